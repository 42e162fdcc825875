"""Column expressions for places in text, in time proportional to the text's length.

A fold that appends to an array copies the array at every step.  The folds here work on
blocks of a few hundred elements, so that only short arrays are copied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _blocks(values: Column) -> Column:
    """``values`` cut into arrays of at most BLOCK elements; one empty array if there are none."""
    last = F.floor((F.greatest(F.size(values), F.lit(1)) - 1) / BLOCK)
    return F.transform(F.sequence(F.lit(0).cast("long"), last), lambda b: F.slice(values, (b * BLOCK + 1).cast("int"), BLOCK))


def running(values: Column, initial: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each of ``values``, where ``step`` makes it from the one before and the value."""
    last = lambda states: F.element_at(states, -1)
    others = lambda states: F.slice(states, 2, F.greatest(F.size(states) - 1, F.lit(0)))

    def fold(block: Column, state: Column) -> Column:
        return F.aggregate(block, F.array(state), lambda done, v: F.concat(done, F.array(step(last(done), v))))

    def over(values: Column) -> Column:
        return F.aggregate(
            _blocks(values),
            F.array(F.array(initial)),
            lambda done, block: F.concat(done, F.array(fold(block, last(last(done))))),
            lambda done: F.flatten(F.transform(done, others)),
        )

    return let(values, over)


def locate(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` from the left: ``start``, ``end`` (code points, exclusive) and ``value``."""

    def places(found: Column) -> Column:
        gaps = F.when(F.size(found) > 0, F.split(text, pattern, -1))
        lengths = let(gaps, lambda gap: F.transform(found, lambda v, i: F.length(F.get(gap, i)) + F.length(v)))
        ends = running(lengths, F.lit(0), lambda end, length: end + length)
        return let(
            ends,
            lambda end: F.transform(
                found,
                lambda v, i: F.struct(
                    (F.get(end, i) - F.length(v)).alias("start"), F.get(end, i).alias("end"), v.alias("value")
                ),
            ),
        )

    nothing = F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda f: F.when(F.size(f) > 0, places(f)).otherwise(nothing))


def reaches(spans: Column) -> Column:
    """For ``spans`` in order of their starts: the greatest end up to each of them."""
    return running(F.transform(spans, lambda s: s["end"]), F.lit(0), lambda end, other: F.greatest(end, other))


def texts_between(text: Column, spans: Column) -> Column:
    """What lies before, between and after ``spans`` (in order of their starts), as an array.

    It has one element more than ``spans``; between overlapping ones lies an empty text.
    """

    def cut(ends: Column) -> Column:
        stops = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
        return F.transform(
            stops, lambda to, i: F.struct(F.coalesce(F.get(ends, i - 1), F.lit(0)).alias("at"), to.alias("to"))
        )

    def texts(block: Column) -> Column:
        first = F.get(block, F.lit(0))["at"]
        whole = F.substring(text, first + 1, F.greatest(F.element_at(block, -1)["to"] - first, F.lit(0)))
        return let(
            whole,
            lambda part: F.transform(
                block, lambda c: F.substring(part, c["at"] - first + 1, F.greatest(c["to"] - c["at"], F.lit(0)))
            ),
        )

    return let(let(reaches(spans), cut), lambda cuts: F.flatten(F.transform(_blocks(cuts), texts)))


def apart_from(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``, by their ends; both in any order."""

    def free(places: Column) -> Column:
        return let(
            running(places, F.lit(0), lambda end, p: F.greatest(end, F.when(p["passed"], p["edge"]))),
            lambda ends: F.filter(places, lambda p, at: ~p["passed"] & (F.get(ends, at) <= p["edge"])),
        )

    def place(at: Column, passed: bool, i: Column, edge: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(passed).alias("passed"), i.alias("i"), edge.alias("edge"))

    # others by their starts, and each span by its end, where all others that begin before it have passed
    own = F.transform(spans, lambda s, i: place(s["end"], False, i, s["start"]))
    others = F.transform(others, lambda s, i: place(s["start"], True, i, s["end"]))
    return F.transform(let(F.array_sort(F.concat(own, others)), free), lambda p: F.get(spans, p["i"]))
