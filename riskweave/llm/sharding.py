"""Dealing documents into training shards of nearly equal size.

Longest-processing-time scheduling: groups that must stay together are taken from the
largest to the smallest, and each goes to the shard with the least load, kept in a heap.
Groups are scheduled by size class.  A class spans sizes within 0.1 % of each other, so
their number is bounded whatever the corpus holds, and only the count and mean size of
each class reach the scheduler.  What it returns is how many groups of a class each
shard takes; ranks inside the class then tell which.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.session import ensure_checkpoint_dir

SHARDS = 24
#: Rows that one task numbers at most, about.
BLOCK_ROWS = 100_000
#: Bytes counted for each document besides its text.
ROW_BYTES = 8


def _dealt_below(level: float, loads: list[float], size: float) -> list[int]:
    """How many groups of ``size`` each shard takes while its load is below ``level``."""
    return [max(0, math.ceil((level - load) / size)) for load in loads]


def schedule(classes: list[tuple[int, int, float]], shards: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Longest-processing-time scheduling of classes of equal groups.

    ``classes`` holds (class, number of groups, mean size).  For each class the result
    lists (shard, number of groups it takes).  A large class is dealt in bulk up to the
    load at which the heap would have a few groups left, which the heap then deals.
    """
    heap = [(0.0, shard) for shard in range(shards)]
    plan = []
    for name, count, size in sorted(classes, key=lambda c: (-c[2], c[0])):
        given = [0] * shards
        if count > 4 * shards:
            order = [shard for _, shard in heap]
            loads = [load for load, _ in heap]
            low, high = min(loads), min(loads) + (count + 1) * size
            for _ in range(60):
                level = (low + high) / 2
                low, high = (level, high) if sum(_dealt_below(level, loads, size)) <= count else (low, level)
            for shard, load, n in zip(order, loads, _dealt_below(low, loads, size)):
                given[shard] = n
            heap = [(load + given[shard] * size, shard) for load, shard in heap]
            heapq.heapify(heap)
        for _ in range(count - sum(given)):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            given[shard] += 1
        plan.append((name, [(shard, n) for shard, n in enumerate(given) if n]))
    return plan


def size_class(size: str) -> Column:
    """A number shared by sizes with the same magnitude and the same ten leading bits."""
    magnitude = f"cast(floor(log2({size})) as int)"
    return F.expr(f"{magnitude} * 2048L + shiftright({size}, greatest(0, {magnitude} - 9))")


def number_rows(df: DataFrame, key: str, order: list[str], blocks: int, into: str) -> DataFrame:
    """``df`` with gapless numbers from 0 within each ``key``, counted block by block.

    A key's rows are split over ``blocks`` tasks by a hash of ``order``; the counts of the
    earlier blocks are then added.  ``df`` is read twice.
    """
    df = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(key, "_block")
        .agg(F.count("*").alias("_rows"))
        .select(key, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    )
    inside = F.row_number().over(Window.partitionBy(key, "_block").orderBy(*order))
    return (
        df.withColumn("_number", inside)
        .join(offsets, [key, "_block"])
        .withColumn(into, F.col("_number") - 1 + F.col("_offset"))
        .drop("_block", "_number", "_offset")
    )


def deal_into_shards(docs: DataFrame, shards: int = SHARDS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Documents with equal texts stay in one shard (null counts as the empty text), so a
    text with very many copies can make its shard the largest.  ``size`` is the text's
    UTF-8 bytes plus ROW_BYTES; slots number the documents of a shard from 0 without gaps.
    Repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(value).cast("long") + ROW_BYTES).alias("size"),
        F.crc32(value.cast("binary")).alias("text_crc32"),
        F.unhex(F.md5(value.cast("binary"))).alias("group"),
    ).checkpoint()
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes")).withColumn("class", size_class("bytes"))
    sizes = groups.groupBy("class").agg(F.count("*"), F.avg("bytes")).collect()
    total = sum(count for _, count, _ in sizes)
    plan = spark.createDataFrame(
        schedule([tuple(row) for row in sizes], shards), "class long, taken array<struct<shard int, groups long>>"
    )
    numbered = number_rows(groups, "class", ["group"], 1 + total // BLOCK_ROWS, "rank")
    # at most a few ten thousand classes, whatever the corpus holds
    dealt = numbered.join(F.broadcast(plan), "class").select("group", _shard_of_rank().alias("shard"))
    placed = rows.join(dealt, "group").select("doc_id", "size", "text_crc32", "group", "shard").checkpoint()
    slots = number_rows(placed, "shard", ["doc_id", "group"], 1 + rows.count() // (shards * BLOCK_ROWS), "slot")
    return slots.select("doc_id", "size", "text_crc32", "shard", "slot")


def _shard_of_rank() -> Column:
    """The shard that takes the group of this rank: the first whose running count is past it."""
    return F.aggregate(
        "taken",
        F.struct(F.lit(-1).alias("shard"), F.lit(0).cast("long").alias("past")),
        lambda found, x: F.when(found["past"] > F.col("rank"), found).otherwise(
            F.struct(x["shard"].alias("shard"), (found["past"] + x["groups"]).alias("past"))
        ),
        lambda found: found["shard"],
    )
