"""Connected components of a large graph, as joins and grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import ensure_checkpoint_dir


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())


def _hang_on_least(edges: DataFrame, reach: DataFrame) -> DataFrame:
    """Link ``other`` of every row with the least node that its ``node`` reaches."""
    least = reach.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least connected node) from edges (``node``, ``other``).

    Large-star and small-star steps alternate: each hangs a node's larger (then smaller)
    neighbours on the least one, until every component is a star around its least node.
    Neighbour lists are never gathered.  The least nodes themselves have no row, nor have
    nodes without an edge; self-loops and repeated edges don't matter, nulls are left out.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ordered = lambda df: df.where("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    stars = ordered(edges).distinct().checkpoint()
    before, now = None, _fingerprint(stars)
    while now != before:
        both = stars.union(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        itself = both.select("node", F.col("node").alias("other"))
        large = ordered(_hang_on_least(both.where("other > node"), both.union(itself)).union(stars.limit(0)))
        large = large.distinct().checkpoint()
        small = _hang_on_least(large, large).union(large.groupBy("node").agg(F.min("other").alias("other")))
        stars = ordered(small).distinct().checkpoint()
        before, now = now, _fingerprint(stars)
    return stars.withColumnRenamed("other", "component")
