"""Documents whose sets of five-word shingles are similar, with Bayesian candidate pruning.

1. Equal texts are one class with a count; all further work is on different texts.
2. A text has MinHash values in bands.  Texts with an equal band meet in a bucket; a band's
   hash is all that is shuffled until a bucket is known to hold more than one text.
3. Inside a bucket the MinHash values of each pair are compared a few at a time.  A pair is
   dropped once the posterior probability that its similarity reaches the threshold falls
   below a tolerance.
4. What is left is verified on the whole shingle sets.

A pair is looked at in the first bucket that holds both texts and nowhere else, so links
are counted once and never listed: each task returns its texts' link counts and a spanning
forest of their links.  Buckets beyond BLOCK texts are split, and each pair of blocks is a
task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.llm.components import connected_components
from riskweave.llm.frames import add_columns, strings
from riskweave.session import ensure_checkpoint_dir

THRESHOLD = 0.8
SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 30, 5
#: Compared before each decision of the pruning.
STEP = 15
#: A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-6
#: Texts of one bucket that a task compares with each other, or with as many others.
BLOCK = 512


def shingle_hashes(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; a shorter text is one shingle."""
    words = text.split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    codes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    size = min(size, len(words))
    keys = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(keys)]
    return np.unique(keys ^ (keys >> np.uint64(29)))


def _multipliers(n: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(20)
    odd = random.integers(0, 1 << 63, size=n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return odd, random.integers(0, 1 << 63, size=n, dtype=np.uint64)


def min_hashes(shingles: list[np.ndarray], n: int = BANDS * BAND_ROWS) -> np.ndarray:
    """One row of ``n`` MinHash values, cut to 16 bits, for each non-empty shingle set."""
    flat = np.concatenate(shingles)
    starts = np.cumsum([0] + [len(s) for s in shingles[:-1]])
    out = np.empty((n, len(shingles)), dtype=np.uint16)
    for i, (a, b) in enumerate(zip(*_multipliers(n))):
        out[i] = np.minimum.reduceat(((flat * a + b) >> np.uint64(32)).astype(np.uint32), starts) & 0xFFFF
    return np.ascontiguousarray(out.T)


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE, n: int = BANDS * BAND_ROWS) -> dict:
    """For each number of compared values: the fewest matches with which a pair stays.

    With a uniform prior the posterior of the similarity after m matches in k values is
    Beta(m + 1, k - m + 1), whose upper tail is a binomial sum.
    """
    fewest = {}
    for k in range(STEP, n + 1, STEP):
        tail = 0.0
        for m in range(k + 1):
            tail += math.comb(k + 1, m) * threshold**m * (1 - threshold) ** (k + 1 - m)
            if tail >= tolerance:
                fewest[k] = m
                break
    return fewest


def _signatures(docs: DataFrame) -> DataFrame:
    """``node`` and MinHash values (binary) of every text with a word."""

    def make():
        def compute(column: pa.Array) -> list[pa.Array]:
            sets = [shingle_hashes(text) for text in strings(column)]
            filled = [s for s in sets if len(s)]
            values = iter(min_hashes(filled)) if filled else iter(())
            return [pa.array([next(values).tobytes() if len(s) else None for s in sets], pa.binary())]

        return compute

    return add_columns(docs, "text", T.StructType([T.StructField("hashes", T.BinaryType())]), make)


def _band_hashes() -> Column:
    """Array of one hash for each band of MinHash values."""
    width = 2 * BAND_ROWS
    return F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.xxhash64(band, F.substring(F.col("hashes"), band * width + 1, F.lit(width))),
    )


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``keys``, several small groups at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        codes = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in codes], axis=0)) + 1
        if held:
            last = [held[-1].column(key)[-1].as_py() for key in keys]
            if last != [c[0] for c in codes]:
                changes = np.append(0, changes)
        if len(changes):
            cut = int(changes[-1])
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(len(column), -1)


def _candidates(table: pa.Table, hashes: np.ndarray, fewest: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows in one bucket that survive the pruning, a few diagonals at a time.

    Rows carry (bucket, band, first block, second block, own block).  A pair counts if this
    is the first band that both texts share; with two blocks, one row comes from each.
    """
    code = lambda name: table.column(name).to_numpy()
    bucket, band, one, two, own = map(code, ("bucket", "band", "one", "two", "own"))
    bands = hashes.reshape(len(hashes), BANDS, BAND_ROWS)
    group = np.append(0, np.cumsum((bucket[1:] != bucket[:-1]) | (one[1:] != one[:-1]) | (two[1:] != two[:-1])))
    ends = np.searchsorted(group, group, "right")
    left = np.arange(len(group))
    ahead = 1
    while len(left := left[left + ahead < ends[left]]):
        i, j = left, left + ahead
        mixed = (one[i] == two[i]) | (own[i] != own[j])
        i, j = i[mixed], j[mixed]
        for k in range(0, BANDS * BAND_ROWS, STEP):
            if not len(i):
                break
            part = (hashes[i, k : k + STEP] == hashes[j, k : k + STEP]).sum(axis=1)
            matched = part if k == 0 else matched + part
            stays = matched >= fewest[k + STEP]
            i, j, matched = i[stays], j[stays], matched[stays]
        if len(i):
            shared = (bands[i] == bands[j]).all(axis=2)
            first = shared.argmax(axis=1) == band[i]
            yield i[first], j[first]
        ahead += 1


def _meeting_texts(fewest: dict):
    """Rows of a bucket whose text has a surviving pair there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, ["bucket", "one", "two"]):
            met = np.zeros(table.num_rows, dtype=bool)
            for i, j in _candidates(table, _matrix(table.column("hashes")), fewest):
                met[i] = met[j] = True
            if met.any():
                yield from table.filter(pa.array(met)).combine_chunks().to_batches()

    return run


def _similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Whether two sorted sets have at least this Jaccard similarity."""
    if min(len(a), len(b)) < threshold * max(len(a), len(b)):
        return False
    if len(a) > len(b):
        a, b = b, a
    places = np.searchsorted(b, a)
    both = int((b[np.minimum(places, len(b) - 1)] == a).sum())
    return both >= threshold * (len(a) + len(b) - both) - 1e-9


def _verified_links(fewest: dict, threshold: float):
    """For each text of a bucket: its verified links there and one linked text towards the bucket's root."""
    schema = pa.schema(
        [("node", pa.binary()), ("other", pa.binary()), ("texts", pa.int64()), ("documents", pa.int64())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, ["bucket", "one", "two"]):
            n = table.num_rows
            sets = [np.frombuffer(x, dtype=np.uint64) for x in table.column("shingles").to_pylist()]
            copies = table.column("copies").to_numpy()
            texts, documents, root = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64), list(range(n))

            def top(x: int) -> int:
                while root[x] != x:
                    root[x] = x = root[root[x]]
                return x

            for rows, others in _candidates(table, _matrix(table.column("hashes")), fewest):
                for i, j in zip(rows.tolist(), others.tolist()):
                    if _similar(sets[i], sets[j], threshold):
                        texts[i] += 1
                        texts[j] += 1
                        documents[i] += copies[j]
                        documents[j] += copies[i]
                        a, b = top(i), top(j)
                        root[max(a, b)] = min(a, b)
            linked = np.flatnonzero(texts)
            if len(linked):
                nodes = table.column("node").to_pylist()
                columns = [
                    [nodes[i] for i in linked],
                    [nodes[top(int(i))] for i in linked],
                    texts[linked],
                    documents[linked],
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return run


def _shingle_sets(texts: DataFrame) -> DataFrame:
    def make():
        def compute(column: pa.Array) -> list[pa.Array]:
            return [pa.array([shingle_hashes(text).tobytes() for text in strings(column)], pa.binary())]

        return compute

    return add_columns(texts, "text", T.StructType([T.StructField("shingles", T.BinaryType())]), make)


def link_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    threshold: float = THRESHOLD,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Per document: ``doc_id``, ``node``, ``class_id``, ``n_links``, ``n_text_links`` and ``is_first``.

    ``node`` is a digest of the text.  Two documents are linked when the Jaccard similarity of their shingle sets is at least
    ``threshold``.  ``class_id`` is the smallest doc_id among all documents connected by
    links, and ``is_first`` marks one document of each class: the one with that id.
    ``n_links`` counts linked documents, copies of the own text included; ``n_text_links``
    counts linked different texts.  Shingles are case-sensitive words between white space.
    Null and empty texts have no links and stay on their own.  Repeated rows (equal id and
    text) count as copies, and the first of them alone may be ``is_first``.  A null doc_id
    is smaller than all others.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    fewest = least_matches(threshold, tolerance)
    named = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))).alias("node"),
    )
    rows = _signatures(named).drop("text").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    texts = (
        rows.where("hashes is not null")
        .groupBy("node")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("least_id"),
            F.min(F.struct("doc_id", "row")).alias("least"),
            F.any_value("hashes").alias("hashes"),
        )
        .checkpoint()
    )

    bands = texts.select("node", F.posexplode(_band_hashes()).alias("band", "bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    meeting = bands.join(shared, "bucket").join(texts.select("node", "hashes"), "node")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.struct(F.least("own", other).alias("one"), F.greatest("own", other).alias("two")),
    )
    blocked = (
        meeting.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .select("node", "hashes", "bucket", "band", "own", F.explode(pairs).alias("pair"))
        .select("node", "hashes", "bucket", "band", "own", "pair.one", "pair.two")
    )
    by_task = ["bucket", "one", "two"]
    met = (
        blocked.repartition(*by_task)
        .sortWithinPartitions(*by_task)
        .mapInArrow(_meeting_texts(fewest), blocked.schema)
        .checkpoint()
    )

    wanted = met.groupBy("node").agg(F.collect_list(F.struct("bucket", "band", "own", "one", "two")).alias("places"))
    holders = texts.select("node", "least_id", "copies", "hashes").join(wanted, "node").withColumnRenamed("node", "held")
    same = (F.col("node") == F.col("held")) & F.col("doc_id").eqNullSafe(F.col("least_id"))
    chosen = named.join(holders, same).drop("held", "least_id").dropDuplicates(["node"])
    verifying = (
        _shingle_sets(chosen)
        .select("node", "hashes", "copies", "shingles", F.explode("places").alias("place"))
        .select("node", "hashes", "copies", "shingles", "place.*")
    )
    links = (
        verifying.repartition(*by_task)
        .sortWithinPartitions(*by_task)
        .mapInArrow(
            _verified_links(fewest, threshold), "node binary, other binary, texts bigint, documents bigint"
        )
        .checkpoint()
    )

    counts = links.groupBy("node").agg(F.sum("texts").alias("texts"), F.sum("documents").alias("documents"))
    components = connected_components(links.where("node != other").select("node", "other"))
    known = texts.select("node", "copies", "least").join(components, "node", "left")
    component = F.coalesce("component", "node")
    least = known.groupBy(component.alias("component")).agg(F.min("least").alias("first"))
    classes = (
        known.withColumn("component", component)
        .join(least, "component")
        .join(counts, "node", "left")
        .select("node", "first", "copies", "texts", "documents")
    )
    own = F.coalesce(F.col("first.row") == F.col("row"), F.lit(True))
    return rows.join(classes, "node", "left").select(
        "doc_id",
        "node",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("documents", F.lit(0))).alias("n_links"),
        F.coalesce("texts", F.lit(0)).cast("long").alias("n_text_links"),
        own.alias("is_first"),
    )



def keep_first_of_each_class(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each class of near duplicates.

    Documents without near duplicates stay, those with an empty or a null text too.
    """
    keys = (
        link_near_duplicates(docs, text, doc_id)
        .groupBy(F.col("doc_id").alias("_id"), F.col("node").alias("_node"))
        .agg(F.max("is_first").alias("_first"), F.count("*").alias("_rows"), F.max("n_links").alias("_links"))
        .where("_first")
    )
    named = docs.withColumn("_text", F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))))
    kept = named.join(keys, F.col(doc_id).eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_node")))
    # a repeated row is its own near duplicate; only these rows are compared with each other
    repeated = (F.col("_rows") > 1) & (F.col("_links") > 0)
    once = kept.where(~repeated).union(kept.where(repeated).dropDuplicates(["_id", "_node"]))
    return once.select(*docs.columns)
