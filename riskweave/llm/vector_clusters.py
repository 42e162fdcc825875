"""Lloyd's clustering of integer vectors, split by dimensions as well as by rows.

Vectors are packed into chunks, and each chunk is cut into blocks of a few dimensions.  A
task that holds a block computes the distances that its dimensions contribute; the blocks of
a chunk are then added up by key, which gives the nearest centroids.  These go back to the
blocks, each of which sums its own dimensions, so every slice of a centroid is renewed
from its own blocks alone.  All arithmetic is exact, so the result doesn't depend on how
rows are spread.

The blocks are shuffled and checkpointed once.  A round moves partial distances and nearest
numbers only, and the driver sees nothing but the centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import ensure_checkpoint_dir

CLUSTERS, ROUNDS = 8, 10
SCALE = 1024
#: Integer components stay within this, so that squared distances of up to 64 dimensions fit
#: into 64 bits.
LARGEST = 2**27

CHUNK_ROWS = 4096
BLOCK_DIMENSIONS = 32
#: At half a megabyte a block, so a task holds a few dozen megabytes.
BLOCKS_PER_TASK = 64


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``point``, the components times ``scale``, rounded down.

    Vectors of another length and those with a null or non-finite component are left out.
    Components beyond LARGEST are set to it.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform(
        "embedding",
        lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * scale))).cast("int"),
    )
    return vectors.where(F.coalesce((F.size("embedding") == dimensions) & finite, F.lit(False))).select(
        "vec_id", scaled.alias("point")
    )


def first_centroids(points: DataFrame, k: int = CLUSTERS, seed: int = 3) -> np.ndarray:
    """The ``k`` points whose ids have the least hashes, in the order of these; fewer if there are fewer."""
    order = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id")).cast("binary"), 256)
    return np.array([row.point for row in points.orderBy(order, "point").limit(k).collect()], dtype=np.int64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            part = batch.slice(start, CHUNK_ROWS)
            points = part.column("point").flatten().to_numpy().astype(np.int32)
            ids = pa.ListArray.from_arrays([0, part.num_rows], part.column("vec_id"))
            yield pa.RecordBatch.from_pydict({"ids": ids, "points": [points.tobytes()]})


def _blocks(chunks: DataFrame, dimensions: int, tasks: int) -> RDD:
    """Blocks keyed by (chunk, first dimension), spread over tasks by both."""

    def cut(row) -> Iterator[tuple]:
        points = np.frombuffer(row.points, dtype=np.int32).reshape(-1, dimensions)
        for first in range(0, dimensions, BLOCK_DIMENSIONS):
            yield (row.chunk, first), np.ascontiguousarray(points[:, first : first + BLOCK_DIMENSIONS])

    return chunks.select("chunk", "points").rdd.flatMap(cut).partitionBy(tasks)


def _partial_distances(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances within the block's dimensions: a row per vector, a column per centroid."""
    wide = block.astype(np.int64)
    distances = np.stack([np.square(wide - centroid).sum(axis=1) for centroid in centroids], axis=1)
    return distances.astype(np.uint32) if distances.max() < 2**32 else distances


def _totals(blocks: RDD, centroids: np.ndarray, tasks: int) -> RDD:
    """Squared distances of each chunk's vectors to all centroids."""

    def partial(item: tuple) -> tuple:
        (chunk, first), block = item
        return chunk, _partial_distances(block, centroids[:, first : first + block.shape[1]])

    return blocks.coalesce(tasks).map(partial).reduceByKey(lambda a, b: np.add(a, b, dtype=np.int64), tasks)


def _renewed(blocks: RDD, centroids: np.ndarray, tasks: int) -> np.ndarray:
    """The centroids after one round."""
    k, dimensions = centroids.shape
    firsts = range(0, dimensions, BLOCK_DIMENSIONS)

    def send_back(item: tuple) -> Iterator[tuple]:
        chunk, distances = item
        nearest = distances.argmin(axis=1).astype(np.min_scalar_type(k))
        for first in firsts:
            yield (chunk, first), nearest

    def sums(items: Iterator[tuple]) -> Iterator[tuple]:
        """Sums and sizes of the clusters, once both parts of a pair have come by."""
        waiting = {}
        for key, part in items:
            other = waiting.pop(key, None)
            if other is None:
                waiting[key] = part
                continue
            block, nearest = (part, other) if part.ndim == 2 else (other, part)
            members = [block[nearest == number] for number in range(k)]
            # Python's own integers, so that sums over any number of chunks are exact
            total = np.array([m.sum(axis=0, dtype=np.int64) for m in members]).astype(object)
            yield key[1], (total, np.array([len(m) for m in members]).astype(object))

    def renew(item: tuple) -> tuple:
        first, (total, count) = item
        own = centroids[:, first : first + total.shape[1]]
        return first, np.array([t // n if n else old for t, n, old in zip(total, count, own)]).astype(np.int64)

    # dealt like the blocks, which then stay where they are
    sent = _totals(blocks, centroids, tasks).flatMap(send_back).partitionBy(tasks)
    slices = (
        blocks.union(sent)
        .coalesce(tasks)
        .mapPartitions(sums)
        .reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]), len(firsts))
        .map(renew)
    )
    return np.concatenate([part for _, part in sorted(slices.collect(), key=lambda item: item[0])], axis=1)


def _nearest(chunks: DataFrame, blocks: RDD, centroids: np.ndarray, tasks: int) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` of every vector."""

    def pick(distances: np.ndarray) -> tuple:
        nearest = distances.argmin(axis=1)
        least = np.take_along_axis(distances, nearest[:, None], axis=1)[:, 0]
        return bytearray(nearest.astype(np.int32)), bytearray(least.astype(np.int64))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, nearest, least in zip(*batch.columns):
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": ids.values,
                        "cluster": np.frombuffer(nearest.as_py(), dtype=np.int32),
                        "distance": np.frombuffer(least.as_py(), dtype=np.int64),
                    }
                )

    rows = _totals(blocks, centroids, tasks).map(lambda item: (item[0], *pick(item[1])))
    packed = chunks.sparkSession.createDataFrame(rows, "chunk long, nearest binary, least binary")
    return chunks.select("chunk", "ids").join(packed, "chunk").select("ids", "nearest", "least").mapInArrow(
        unpack, "vec_id long, cluster int, distance long"
    )


def cluster_points(points: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The nearest centroid of every point after ``rounds`` of Lloyd's method, and the centroids.

    ``points`` has ``vec_id`` and ``point`` (integers, as many as a centroid has).  The frame
    has ``vec_id``, ``cluster`` (number of the centroid) and ``distance`` (squared).  Ties go
    to the smaller number, means are rounded down, and centroids without a point stay.
    """
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    chunks = (
        points.mapInArrow(_pack, "ids array<long>, points binary")
        .withColumn("chunk", F.monotonically_increasing_id())
        .checkpoint()
    )
    per_chunk = -(-centroids.shape[1] // BLOCK_DIMENSIONS)
    tasks = chunks.count() * per_chunk // BLOCKS_PER_TASK + 1
    blocks = _blocks(chunks, centroids.shape[1], tasks)
    blocks.checkpoint()
    for _ in range(rounds):
        before, centroids = centroids, _renewed(blocks, centroids, tasks)
        if np.array_equal(before, centroids):
            break
    return _nearest(chunks, blocks, centroids, tasks).checkpoint(), centroids


def centroid_clusters(vectors: DataFrame, dimensions: int = 64, k: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Cluster ``embedding`` and describe each vector's cluster.

    Returns ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia`` and ``inertia`` (the
    distances summed over the cluster and over all vectors; at most the largest long) and
    ``centroid_sha256`` (of the final centroid's components, joined by commas).

    Vectors that ``integer_vectors`` leaves out have no row.  Repeated rows and ids count
    each time.  Fewer vectors than ``k`` give fewer clusters, none give no rows.
    """
    points = integer_vectors(vectors, dimensions)
    centroids = first_centroids(points, k)
    spark = vectors.sparkSession
    if not len(centroids):
        nothing = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], f"vec_id long, {nothing}")
    nearest, centroids = cluster_points(points, centroids, rounds)
    digests = [
        (number, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for number, centroid in enumerate(centroids.tolist())
    ]
    exact = nearest.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum"))
    sums = {row.cluster: int(row["sum"]) for row in exact.collect()}
    bounded = lambda total: min(total, 2**63 - 1)
    described = spark.createDataFrame(
        [(number, bounded(sums.get(number, 0)), bounded(sum(sums.values())), digest) for number, digest in digests],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return nearest.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", *described.columns[1:])
