"""Finding passages of evaluation benchmarks inside documents.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case.
Every ten consecutive words of a benchmark item form a window; an item with fewer words
is one window.  All windows of a benchmark part go into one Aho-Corasick automaton,
which reads each document once; matches are mapped back to words and to characters of
the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.llm.frames import add_columns, strings

WINDOW_WORDS = 10
#: Benchmark text in one automaton, which takes some 330 times as much memory in each Python
#: worker; a larger benchmark is scanned for in several passes.
PART_BYTES = 2 << 20

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Over UTF-8 bytes: lower case for A-Z, a space for every other byte that is in no word.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField(
            "spans",
            T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])),
        ),
    ]
)


def normalised(text: str) -> str:
    """The text's words between single spaces, with a space at either end."""
    words = text.encode("utf-8", "replace").translate(_TO_WORDS).split()
    return (b" " + b" ".join(words) + b" ").decode() if words else " "


def windows(text: str, size: int = WINDOW_WORDS) -> Iterator[str]:
    words = normalised(text).split(" ")[1:-1]
    for start in range(max(1, len(words) - size + 1) if words else 0):
        yield " " + " ".join(words[start : start + size]) + " "


def build_automaton(items: list[tuple[str, str]], size: int = WINDOW_WORDS) -> ahocorasick.Automaton | None:
    """The automaton over all windows of (item, text) pairs, or None if there are none."""
    owners: dict[str, list[str]] = {}
    for item, text in items:
        for window in set(windows(text, size)):
            owners.setdefault(window, []).append(item)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for window, who in owners.items():
        automaton.add_word(window, (window, who))
    automaton.make_automaton()
    return automaton


def scan(text: str, automaton: ahocorasick.Automaton | None) -> tuple[int, np.ndarray, set[str]]:
    """The number of words, the indices of the words hit, and the items found."""
    flat = normalised(text)
    n_words, matches, items = flat.count(" ") - 1, [], set()
    if automaton is not None and n_words > 0:
        for end, (window, who) in automaton.iter(flat):
            matches.append((end - len(window) + 1, window.count(" ") - 1))
            items.update(who)
    if not matches:
        return max(0, n_words), np.zeros(0, dtype=np.int64), items
    places = np.flatnonzero(np.array(list(flat)) == " ")
    starts = np.searchsorted(places, [place for place, _ in matches])
    change = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + [size for _, size in matches], -1)
    return n_words, np.flatnonzero(np.cumsum(change[:-1])), items


def original_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character spans of runs of hit words in the original text (end exclusive)."""
    if not len(hit):
        return []
    words = [match.span() for match in WORD.finditer(text)]
    runs = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
    return [{"start": words[run[0]][0], "end": words[run[-1]][1]} for run in runs]


def _parts(benchmark: DataFrame, item: str, column: str) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in parts of at most about PART_BYTES, one at a time."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(column).alias("text")).where(
        "item is not null and text is not null"
    )
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // PART_BYTES
    for part in range(parts):
        chosen = items if parts == 1 else items.where(F.expr(f"pmod(xxhash64(item, text), {parts}) = {part}"))
        yield [tuple(row) for row in chosen.collect()]


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    size: int = WINDOW_WORDS,
) -> DataFrame:
    """``docs`` with the benchmark text found in each document.

    Adds ``n_words``, ``n_hit`` (words inside an occurrence of a window), ``items``
    (sorted ids, as strings, of items with an occurring window) and ``spans``
    (characters of the original text).  A null or empty text has no words; benchmark
    rows without an id or a text are left out, repeated rows count once.

    The benchmark is read to the driver in parts of bounded size; each further part is
    one more pass over the documents, after a checkpoint.
    """
    spark = docs.sparkSession
    found = None
    for part in _parts(benchmark, item, item_text):
        items = spark.sparkContext.broadcast(part)

        def make(items=items):
            automaton = build_automaton(items.value, size)

            def compute(column: pa.Array) -> list[pa.Array]:
                rows = []
                for value in strings(column):
                    n_words, hit, who = scan(value, automaton)
                    rows.append((n_words, len(hit), sorted(who), original_spans(value, hit)))
                kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(_SPAN)]
                return [pa.array(list(values), kind) for values, kind in zip(zip(*rows), kinds)]

            return compute

        if found is None:
            found = add_columns(docs, text, FOUND, make)
        else:
            earlier = found.withColumnsRenamed({"items": "_items", "spans": "_spans"}).checkpoint()
            found = add_columns(earlier, text, FOUND, make)
            found = _merged(found, text)
    return found


def _merged(found: DataFrame, text: str) -> DataFrame:
    """One row's findings of two passes as one: united items and spans, words counted anew."""
    spans = F.array_sort(F.concat("_spans", "spans"))
    joined = F.aggregate(
        spans,
        F.slice(spans, 1, 0),
        lambda done, x: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["start"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(
                    F.struct(
                        F.element_at(done, -1)["start"].alias("start"),
                        F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(x))),
    )
    pattern = F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    words = lambda x: F.regexp_count(F.substring(F.col(text), x["start"] + 1, x["end"] - x["start"]), pattern)
    return (
        found.withColumns({"spans": joined, "items": F.array_sort(F.array_union("_items", "items"))})
        .withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + words(x)))
        .drop("_items", "_spans")
    )


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
