"""Data-quality checks of the staged security log.

Each check is one global aggregation returning a single row with the test
name, PASS or FAIL, and what it observed; the report fuses the checks into
one table.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.config import AS_OF
from riskweave.functions.exprs import count_if, ts_lit

RESULT_COLUMNS = ["test_name", "test_result", "violations", "latest_incident", "expected_threshold"]


def _result(df: DataFrame, name: str, passed: Column, violations: Column, latest: Column, threshold: Column):
    return df.select(
        F.lit(name).alias("test_name"),
        F.when(passed, "PASS").otherwise("FAIL").alias("test_result"),
        violations.cast("bigint").alias("violations"),
        latest.cast("timestamp_ntz").alias("latest_incident"),
        threshold.cast("timestamp_ntz").alias("expected_threshold"),
    )


def _count_check(log: DataFrame, name: str, bad: Column) -> DataFrame:
    agg = log.agg(count_if(bad).alias("v"))
    return _result(agg, name, F.col("v") == 0, F.col("v"), F.lit(None), F.lit(None))


def check_freshness(log: DataFrame, as_of: datetime = AS_OF, max_age_days: int = 7) -> DataFrame:
    """PASS when the latest event is at most ``max_age_days`` old; an empty log fails."""
    threshold = ts_lit(as_of - timedelta(days=max_age_days))
    agg = log.agg(F.max("incident_timestamp").alias("latest"))
    latest = F.col("latest")
    return _result(
        agg, "Data Freshness Check", F.coalesce(latest >= threshold, F.lit(False)), F.lit(None), latest, threshold
    )


def check_required_fields(log: DataFrame) -> DataFrame:
    bad = F.col("customer_id").isNull() | F.col("attack_type").isNull() | F.col("severity_level").isNull()
    return _count_check(log, "Missing Critical Fields", bad)


def check_anomaly_range(log: DataFrame) -> DataFrame:
    score = F.col("anomaly_score")
    return _count_check(log, "Anomaly Score Range", (score < 0) | (score > 100))


def check_duplicates(log: DataFrame) -> DataFrame:
    """Count (customer, time, source, attack) keys seen more than once (groups, not rows)."""
    dups = (
        log.groupBy("customer_id", "incident_timestamp", "source_ip", "attack_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(count_if(F.col("n") > 1).alias("v"))
    )
    return _result(dups, "Duplicate Incidents", F.col("v") == 0, F.col("v"), F.lit(None), F.lit(None))


def quality_report(log: DataFrame, as_of: datetime = AS_OF, max_age_days: int = 7) -> DataFrame:
    """All four checks in one table.

    Freshness, required fields and score range share one scan of the log (one
    fused global aggregation whose single row unfolds into three); only the
    duplicate check needs its own grouping.
    """
    threshold = ts_lit(as_of - timedelta(days=max_age_days))
    score = F.col("anomaly_score")
    missing = F.col("customer_id").isNull() | F.col("attack_type").isNull() | F.col("severity_level").isNull()
    fused = log.agg(
        F.max("incident_timestamp").alias("latest"),
        count_if(missing).alias("missing"),
        count_if((score < 0) | (score > 100)).alias("out_of_range"),
    )
    none_ts = F.lit(None).cast("timestamp_ntz")
    none_n = F.lit(None).cast("bigint")

    def row(name, passed, violations, latest, thr):
        return F.struct(
            F.lit(name).alias("test_name"),
            F.when(passed, "PASS").otherwise("FAIL").alias("test_result"),
            violations.cast("bigint").alias("violations"),
            latest.cast("timestamp_ntz").alias("latest_incident"),
            thr.cast("timestamp_ntz").alias("expected_threshold"),
        )

    latest = F.col("latest")
    three = fused.select(
        F.inline(
            F.array(
                row("Data Freshness Check", F.coalesce(latest >= threshold, F.lit(False)), none_n, latest, threshold),
                row("Missing Critical Fields", F.col("missing") == 0, F.col("missing"), none_ts, none_ts),
                row("Anomaly Score Range", F.col("out_of_range") == 0, F.col("out_of_range"), none_ts, none_ts),
            )
        )
    )
    return three.unionByName(check_duplicates(log))
