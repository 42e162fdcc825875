"""Ingestion of landed files: header CSV, a folder of raw tables, and help-desk
API responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.config import AS_OF
from riskweave.functions.exprs import ts_lit
from riskweave.sources.schemas import RAW_TABLES


def _missing_path(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             missing_ok: bool = False, renames: dict[str, str] | None = None) -> DataFrame:
    """Read a header CSV; columns are matched to ``schema`` by name, not position.

    Every field is read as text first and converted with ``try_cast``, so a bad
    value becomes NULL instead of failing the job or shifting columns.  Header
    names in ``renames`` are mapped to schema names first; schema columns
    missing from the file become typed NULLs.  Without a schema the types are
    inferred.  A missing file gives an empty table when ``missing_ok``.
    """
    try:
        if schema is None:
            return spark.read.option("header", True).option("inferSchema", True).csv(path)
        text = spark.read.option("header", True).option("inferSchema", False).csv(path)
    except AnalysisException as err:
        if missing_ok and _missing_path(err) and schema is not None:
            return spark.createDataFrame([], schema)
        raise
    for header, column in (renames or {}).items():
        if header in text.columns and column not in text.columns:
            text = text.withColumnRenamed(header, column)
    present = set(text.columns)
    cols = [
        (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType))
        .alias(f.name)
        for f in schema.fields
    ]
    return text.select(*cols)


def load_raw_tables(
    spark: SparkSession,
    base_uri: str,
    names: list[str] | None = None,
    file_format: str = "parquet",
    database: str | None = None,
) -> DataFrame:
    """Load every present raw file of ``base_uri`` into a table named by its stem.

    ``base_uri`` may be any Hadoop file system URI (local, HDFS, S3, ...).  A
    table replaces its earlier version on rerun; names without a file are
    reported as missing.  Returns one status row per requested name.
    """
    from riskweave.sources.sinks import materialize_all

    names = list(RAW_TABLES) if names is None else names
    frames, missing = {}, set()
    for name in names:
        path = f"{base_uri.rstrip('/')}/{name}.{file_format}"
        try:
            if file_format == "csv":
                df = spark.read.option("header", True).option("inferSchema", True).csv(path)
            else:
                df = spark.read.format(file_format).load(path)
        except AnalysisException as err:
            if _missing_path(err):
                missing.add(name)
                continue
            raise
        frames[f"{database}.{name}" if database else name] = df
    counts = materialize_all(frames, "table")
    statuses = [
        (name, "missing", None) if name in missing
        else (name, "loaded", counts[f"{database}.{name}" if database else name])
        for name in names
    ]
    schema = "table_name string, status string, row_count bigint"
    return spark.createDataFrame(statuses, schema)


# Element schema of the ``tickets`` array in help-desk API responses.  Fields
# are read as text; the nested assignee is kept as a struct.
TICKET_ELEMENT = T.StructType(
    [
        T.StructField("ticket_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField(
            "assignee",
            T.StructType([T.StructField("team", T.StringType()), T.StructField("tier", T.IntegerType())]),
        ),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)
PAYLOAD_BODY = T.StructType(
    [
        T.StructField("page", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("tickets", T.ArrayType(TICKET_ELEMENT)),
    ]
)


def parse_iso_utc(c):
    """ISO-8601 text with a trailing ``Z`` as a zone-free UTC timestamp; bad text gives NULL."""
    # Text without a zone becomes a zone-free timestamp directly, so times that the
    # session's zone skips in spring are kept.
    complete = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"
    return F.when(c.rlike(complete), F.regexp_replace(c, "Z$", "").try_cast("timestamp_ntz"))


def flatten_ticket_payloads(payloads: DataFrame, extracted_at: datetime = AS_OF) -> tuple[DataFrame, DataFrame]:
    """One row per ticket listed in a usable response, plus the rejected responses.

    A response is usable when its status is 200 and its body is a JSON object;
    others go to the rejected table with reason ``status`` or ``parse``.
    Parsing never fails the job: bad bodies are recognised with a JSON check
    before their fields are read.
    """
    checked = payloads.select(
        "response_id",
        "body",
        F.when(~F.col("http_status").eqNullSafe(200), F.lit("status"))
        .when(F.json_object_keys("body").isNull(), F.lit("parse"))
        .alias("reason"),
    )
    rejected = checked.filter(F.col("reason").isNotNull()).select("response_id", "reason")
    usable = checked.filter(F.col("reason").isNull()).select(
        "response_id", F.from_json("body", PAYLOAD_BODY).alias("j")
    )
    exploded = usable.select("response_id", F.posexplode(F.col("j.tickets")).alias("ticket_index", "t"))
    tickets = exploded.select(
        "response_id",
        F.col("ticket_index").cast("int"),
        F.col("t.ticket_id").alias("ticket_id"),
        F.col("t.customer_id").alias("customer_id"),
        F.col("t.priority").alias("priority"),
        F.col("t.status").alias("status"),
        parse_iso_utc(F.col("t.created_at")).alias("created_at"),
        F.col("t.category").alias("category"),
        F.col("t.assignee.team").alias("assignee_team"),
        F.col("t.assignee.tier").cast("int").alias("assignee_tier"),
        F.col("t.tags").alias("tags"),
        ts_lit(extracted_at).alias("extracted_at"),
    )
    return tickets, rejected
