"""Sinks: publish results by name, export CSV, keep snapshots, append the alert log."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskweave.config import AS_OF
from riskweave.session import job_dir


def materialize(df: DataFrame, name: str, kind: str = "table", root: str | None = None) -> int | None:
    """Publish ``df`` under ``name`` so SQL can query it.

    ``view``: a session view (lazy); ``table``: a table replaced in full;
    ``create``: a table written only when no table of that name exists yet.
    Returns the row count of what the name now holds for tables.

    Each table version gets a new folder below ``root`` (by default in the shared folder),
    and the name is pointed to it once it is complete.  So readers see a whole version at
    any time, and a new session can publish over what earlier ones left.  Earlier versions
    stay until someone deletes them, as queries may still read them.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return None
    if kind not in ("table", "create"):
        raise ValueError(f"unknown kind {kind!r}")
    # a session view of the same name is another thing
    table = name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
    if kind == "create" and spark.catalog.tableExists(table):
        return spark.table(table).count()
    path = f"{root or job_dir(spark, 'tables')}/{table}/{uuid.uuid4().hex}"
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    _point_to(spark, table, path)
    return written.get["rows"]


def _point_to(spark: SparkSession, table: str, path: str) -> None:
    """Make ``table`` the data at ``path``, without deleting what it was before."""
    if spark.catalog.tableExists(table):
        fields = lambda df: [(field.name, field.dataType) for field in df.schema]
        if fields(spark.table(table)) == fields(spark.read.parquet(path)):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
            return
        if spark.catalog.getTable(table).tableType == "MANAGED":
            raise ValueError(f"{table} has other columns and would lose its data; rename or drop it first")
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path, source="parquet")


def materialize_all(frames: dict[str, DataFrame], kind: str = "table", parallelism: int = 4) -> dict[str, int | None]:
    """Publish several independent results at once; returns each name's row count.

    Each write is its own Spark job; submitting them from a few threads lets
    the scheduler run their stages side by side, so small marts fill idle
    cores instead of waiting for each other.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(materialize, df, name, kind) for name, df in frames.items()}
        return {name: fut.result() for name, fut in futures.items()}


def export_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a header CSV of ``df``."""
    df.write.mode("overwrite").option("header", True).csv(path)


def snapshot_id(as_of: datetime) -> str:
    return as_of.strftime("%Y%m%d_%H%M%S")


def write_snapshot(df: DataFrame, base: str, as_of: datetime = AS_OF) -> str:
    """Keep ``df`` as snapshot ``yyyyMMdd_HHmmss`` of ``as_of`` and as the latest copy.

    Only the partition of this snapshot is replaced (dynamic partition
    overwrite); other snapshots stay.  The latest copy is replaced in full, from the
    snapshot just written, so ``df`` is computed once.
    """
    sid = snapshot_id(as_of)
    (
        df.withColumn("snapshot_id", F.lit(sid))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_id")
        .parquet(f"{base}/snapshots")
    )
    written = df.sparkSession.read.schema(df.schema).parquet(f"{base}/snapshots/snapshot_id={sid}")
    written.write.mode("overwrite").parquet(f"{base}/latest")
    return sid


def read_latest(spark: SparkSession, base: str) -> DataFrame | None:
    """The latest snapshot below ``base``, or None when none was written."""
    try:
        return spark.read.parquet(f"{base}/latest")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def append_alert_log(alerts: DataFrame, path: str) -> None:
    """Append alerts to the log at ``path`` with their fixed schema; nothing when empty.

    ``alerts`` is read twice, so pass a checkpointed or stored result.
    """
    if not alerts.isEmpty():
        alerts.write.mode("append").parquet(path)
