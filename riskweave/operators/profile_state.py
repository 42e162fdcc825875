"""Incremental per-customer incident profiles over the date-partitioned landed log.

A daily refresh should not re-aggregate the whole history of the log to move the
profiles forward by one day.  The profile state keeps one row of partial
aggregates per (customer, event day): counts, sums with their counts, and
extremes, all of which merge by addition, max or min.  A refresh aggregates only
the landed days that are new or may have changed and overwrites just those day
partitions of the state; the profile is then a small aggregation over the state.

The 30- and 7-day recency counts depend on the reporting instant, so they are
not kept in the state: they come from the landed partitions at or after the
first day a recency count can reach, which partition pruning narrows to about a
month of the log.  The merged profile equals
:func:`riskweave.operators.security.incident_profile` over the whole log.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.config import AS_OF
from riskweave.functions.exprs import safe_div
from riskweave.operators.security import (
    PROFILE_COUNTS,
    finish_profile,
    profile_counts,
    profile_recency,
    recency_start,
)

KEY = "customer_id"
DAY = "incident_date"
_COUNT_NAMES = [name for name, _, _ in PROFILE_COUNTS]


def profile_state(landed: DataFrame) -> DataFrame:
    """Partial profile aggregates per (customer, event day) of landed log rows.

    Rows without a timestamp form the NULL day; rows without a customer are
    left out, as the profile leaves them out.
    """
    return (
        landed.filter(F.col(KEY).isNotNull())
        .groupBy(KEY, DAY)
        .agg(
            *profile_counts(),
            F.sum("severity_score").cast("double").alias("severity_sum"),
            F.count("severity_score").alias("severity_n"),
            F.max("severity_score").alias("max_severity_score"),
            F.sum("anomaly_score").cast("double").alias("anomaly_sum"),
            F.count("anomaly_score").alias("anomaly_n"),
            F.max("anomaly_score").alias("max_anomaly_score"),
            F.min("incident_timestamp").alias("first_incident_date"),
            F.max("incident_timestamp").alias("latest_incident_date"),
        )
    )


LANDED_ROWS = "landed_rows"


def days_to_refresh(landed: DataFrame, state: DataFrame | None, dates: list[date] | None = None) -> DataFrame:
    """The landed rows whose day partition of the state must be recomputed.

    A day is stale when the landed log now holds another number of rows for it than
    the state was built from, however old the day is; ``dates`` adds days by hand.
    The log only grows, so equal counts mean equal rows.  Counting reads no column of
    the log but its partition, and the stale days become a filter on that partition.
    Without a state every landed row is returned.
    """
    if state is None:
        return landed
    now = landed.groupBy(DAY).agg(F.count(F.lit(1)).alias("now"))
    then = state.groupBy(F.col(DAY).alias("_day")).agg(F.max(LANDED_ROWS).alias("then"))
    changed = now.join(then, F.col(DAY).eqNullSafe(F.col("_day")), "left").filter(~F.col("now").eqNullSafe(F.col("then")))
    # One row per calendar day with new rows.
    stale = {row[0] for row in changed.select(DAY).collect()} | set(dates or ())
    days = F.col(DAY).isin(sorted(stale - {None}))
    return landed.filter(days | F.col(DAY).isNull() if None in stale else days)


def refresh_profile_state(
    landed: DataFrame, state: DataFrame | None, state_path: str, dates: list[date] | None = None
) -> int:
    """Recompute the stale day partitions of the state at ``state_path``; return rows written.

    The fresh partial aggregates are checkpointed into the shared checkpoint
    folder before the write, so the write no longer reads the state it
    replaces, and a lost executor recomputes from the checkpoint, not the log.
    Only the rewritten day partitions are replaced (dynamic partition overwrite).
    Every row keeps the number of log rows its day was built from.
    """
    stale = days_to_refresh(landed, state, dates)
    sizes = stale.groupBy(F.col(DAY).alias("_day")).agg(F.count(F.lit(1)).alias(LANDED_ROWS))
    fresh = profile_state(stale).join(sizes, F.col(DAY).eqNullSafe(F.col("_day"))).drop("_day").checkpoint()
    (
        fresh.repartitionByRange(DAY, KEY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(state_path)
    )
    return fresh.count()


def merged_profile(state: DataFrame, landed: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Per-customer profiles from the state plus recency counts from the recent landed days."""
    merged = state.groupBy(KEY).agg(
        *[F.sum(name).alias(name) for name in _COUNT_NAMES],
        safe_div(F.sum("severity_sum"), F.sum("severity_n")).alias("avg_severity_score"),
        F.max("max_severity_score").alias("max_severity_score"),
        safe_div(F.sum("anomaly_sum"), F.sum("anomaly_n")).alias("avg_anomaly_score"),
        F.max("max_anomaly_score").alias("max_anomaly_score"),
        F.min("first_incident_date").alias("first_incident_date"),
        F.max("latest_incident_date").alias("latest_incident_date"),
    )
    # The partition column filter prunes the scan to the recent days.
    first_day = recency_start(as_of).date()
    recent = (
        landed.filter((F.col(DAY) >= F.lit(first_day)) & F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(*profile_recency(as_of))
    )
    joined = merged.join(recent, KEY, "left").select(
        *merged.columns,
        F.coalesce("incidents_last_30_days", F.lit(0)).cast("bigint").alias("incidents_last_30_days"),
        F.coalesce("incidents_last_7_days", F.lit(0)).cast("bigint").alias("incidents_last_7_days"),
    )
    return finish_profile(joined)
