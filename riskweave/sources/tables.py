"""Readers of the raw tables of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.sources.schemas import RAW_TABLES

# Session setting naming the file format of raw folders ("parquet" or "csv").
RAW_FORMAT_CONF = "spark.riskweave.raw.format"

# Header names of raw CSV exports that differ from the declared column names:
# display headers of the security-log export, and older names of case, usage and
# survey columns.
CSV_HEADER_SYNONYMS = {
    "security_events": {
        "Timestamp": "event_timestamp",
        "Source IP Address": "source_ip_address",
        "Destination IP Address": "destination_ip_address",
        "Source Port": "source_port",
        "Destination Port": "destination_port",
        "Protocol": "protocol",
        "Attack Type": "attack_type",
        "Attack Signature": "attack_signature",
        "Severity Level": "severity_level",
        "Action Taken": "action_taken",
        "Malware Indicators": "malware_indicators",
        "Anomaly Scores": "anomaly_scores",
        "Alerts/Warnings": "alerts_warnings",
        "Log Source": "log_source",
        "Network Segment": "network_segment",
        "Geo-location Data": "geo_location_data",
    },
    "incidents": {"detected_date": "detection_time", "incident_date": "detection_time", "resolved_date": "resolution_time"},
    "usage_daily": {"date": "usage_date"},
    "feedback": {"survey_date": "feedback_date", "satisfaction_rating": "satisfaction_score"},
}


def table_path(base: str, name: str, file_format: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{file_format}"


def read_raw(spark: SparkSession, base: str, name: str, file_format: str | None = None) -> DataFrame:
    """Read raw table ``name`` from ``base`` with its declared schema.

    Parquet matches a supplied schema by column name, so the declared types
    apply without inference, and filters and projections reach the scan.  A
    CSV folder (``file_format="csv"`` or the session setting
    ``spark.riskweave.raw.format``) is read as text with its header, synonyms
    renamed, and every column converted by name with ``try_cast``.
    """
    fmt = file_format or spark.conf.get(RAW_FORMAT_CONF, "parquet")
    schema = RAW_TABLES[name]
    if fmt == "csv":
        from riskweave.sources.ingest import scan_csv

        return scan_csv(spark, table_path(base, name, "csv"), schema, renames=CSV_HEADER_SYNONYMS.get(name))
    return spark.read.schema(schema).parquet(table_path(base, name))


class RawTables:
    """Lazy access to the raw tables of one landing folder, by attribute."""

    def __init__(self, spark: SparkSession, base: str, file_format: str | None = None):
        self.spark = spark
        self.base = base
        self.file_format = file_format

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise AttributeError(name)
        return read_raw(self.spark, self.base, name, self.file_format)
