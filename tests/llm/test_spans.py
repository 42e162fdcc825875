"""Places in text against plain Python, also in texts with very many of them."""

import random
import re
import time

from pyspark.sql import functions as F

from riskweave.llm import spans

PAIR = "array<struct<start: int, end: int>>"


def test_running_states_over_several_blocks(spark):
    for n in (0, 1, 2, spans.BLOCK, spans.BLOCK + 1, 5 * spans.BLOCK + 3):
        values = spark.createDataFrame([(list(range(n)),)], "v array<int>")
        got = values.select(spans.running(F.col("v"), F.lit(0), lambda total, v: total + v)).first()[0]
        assert got == [i * (i + 1) // 2 for i in range(n)]


def test_places_and_texts_between(spark):
    texts = ["", "no match", "x12x", "1", "é\U0001f600 12 34x5", "7 " * 900]
    places = spark.createDataFrame([(t,) for t in texts], "text string").withColumn(
        "found", spans.locate(F.col("text"), "[0-9]+")
    )
    for row in places.withColumn("between", spans.texts_between(F.col("text"), F.col("found"))).collect():
        expected = [(*m.span(), m.group()) for m in re.finditer("[0-9]+", row.text)]
        assert list(map(tuple, row.found)) == expected
        assert row.between == re.split("[0-9]+", row.text)


def test_overlapping_spans(spark):
    chance = random.Random(5)
    for _ in range(12):
        make = lambda n: [(s, s + chance.randint(1, 6)) for s in (chance.randint(0, 60) for _ in range(n))]
        some, others = make(chance.randint(0, 9)), make(chance.randint(0, 9))
        rows = spark.createDataFrame([("a" * 70, sorted(some), others)], f"text string, some {PAIR}, others {PAIR}")
        row = rows.select(
            spans.apart_from(F.col("some"), F.col("others")).alias("free"),
            spans.texts_between(F.col("text"), F.col("some")).alias("between"),
        ).first()
        free = [s for s in some if all(o[1] <= s[0] or s[1] <= o[0] for o in others)]
        assert sorted(map(tuple, row.free)) == sorted(free)
        covered = {i for s in some for i in range(*s)}
        assert sum(map(len, row.between)) == 70 - len(covered) and len(row.between) == len(some) + 1


def test_a_hundred_thousand_places_take_seconds(spark):
    rows = spark.createDataFrame([("12 abc " * 100_000,)], "text string")
    found = rows.withColumn("found", spans.locate(F.col("text"), "[0-9]+"))
    begin = time.monotonic()
    row = found.select(
        F.size(spans.apart_from(F.col("found"), F.slice("found", 1, 50_000))).alias("free"),
        F.size(spans.texts_between(F.col("text"), F.col("found"))).alias("between"),
    ).first()
    assert tuple(row) == (50_000, 100_001)
    assert time.monotonic() - begin < 60
