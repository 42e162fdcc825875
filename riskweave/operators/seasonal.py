"""Seasonal profiles of the security log by hour, weekday, month and quarter.

All profiles start from the same base grain (week, month start, hour, weekday,
month, quarter, attack type, severity, customer) and report the plain mean of
the base groups' mean severity.  Months and quarters pool all years.  The base
aggregation is partial per task, and the profiles have at most 24 rows.
"""

from __future__ import annotations

import calendar
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.config import AS_OF
from riskweave.functions.exprs import round_half, round_mean, ts_lit, weekday0

# English day names indexed by weekday number with Sunday 0, and month names 1-12.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
MONTH_NAMES = list(calendar.month_name)[1:]


def base_groups(log: DataFrame) -> DataFrame:
    ts = F.col("incident_timestamp")
    return (
        log.filter(ts.isNotNull())
        .select(
            F.trunc(F.to_date(ts), "week").alias("week_start"),
            F.trunc(F.to_date(ts), "month").alias("month_start"),
            F.hour(ts).alias("hour_of_day"),
            weekday0(ts).alias("day_of_week"),
            F.month(ts).alias("month_of_year"),
            F.quarter(ts).alias("quarter"),
            "attack_type",
            "severity_level",
            "customer_id",
            "severity_score",
        )
        .groupBy("week_start", "month_start", "hour_of_day", "day_of_week", "month_of_year", "quarter",
                 "attack_type", "severity_level", "customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("severity_score").alias("mean_severity"))
    )


def _profile(base: DataFrame, key: str, extra=()):
    return base.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("total_incidents"),
        F.avg("mean_severity").alias("raw_severity"),
        F.countDistinct("customer_id").cast("bigint").alias("customers_affected"),
        *extra,
    )


def _hourly_from(base: DataFrame) -> DataFrame:
    def attack_n(name):
        return F.sum(F.when(F.col("attack_type") == name, F.col("n")).otherwise(0)).cast("bigint")

    return _profile(
        base,
        "hour_of_day",
        (attack_n("Malware").alias("malware_incidents"), attack_n("DDoS").alias("ddos_incidents"),
         attack_n("Intrusion").alias("intrusion_incidents")),
    )


def _hourly(base: DataFrame) -> DataFrame:
    return _hourly_from(base).select(
        F.col("hour_of_day").cast("int"),
        "total_incidents",
        round_mean("raw_severity", 2).alias("avg_hourly_severity"),
        "customers_affected",
        "malware_incidents",
        "ddos_incidents",
        "intrusion_incidents",
    )


def _weekday(base: DataFrame) -> DataFrame:
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return _profile(base, "day_of_week").select(
        F.element_at(names, F.col("day_of_week") + 1).alias("day_name"),
        F.col("day_of_week").cast("int"),
        "total_incidents",
        round_mean("raw_severity", 2).alias("avg_daily_severity"),
        "customers_affected",
    )


def _monthly(base: DataFrame) -> DataFrame:
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return _profile(base, "month_of_year").select(
        F.element_at(names, F.col("month_of_year")).alias("month_name"),
        F.col("month_of_year").cast("int"),
        "total_incidents",
        round_mean("raw_severity", 2).alias("avg_monthly_severity"),
        "customers_affected",
    )


def hourly_pattern(log: DataFrame) -> DataFrame:
    """Volume, mean severity, customers reached and attack counts per hour of day."""
    return _hourly(base_groups(log))


def weekday_pattern(log: DataFrame) -> DataFrame:
    """Profile per weekday, Sunday 0 to Saturday 6, with English day names."""
    return _weekday(base_groups(log))


def monthly_pattern(log: DataFrame) -> DataFrame:
    """Profile per month of the year, all years pooled, with English month names."""
    return _monthly(base_groups(log))


def quarterly_growth(log: DataFrame) -> DataFrame:
    """Quarterly profile with growth over the nearest lower quarter present.

    The window runs over at most four aggregated rows.
    """
    q = _profile(base_groups(log), "quarter")
    prev = F.lag("total_incidents").over(Window.partitionBy(F.lit(0)).orderBy("quarter"))
    q = q.select("*", prev.alias("prev_quarter_incidents"))
    growth = F.try_divide(
        F.lit(100.0) * (F.col("total_incidents") - F.col("prev_quarter_incidents")).cast("double"),
        F.col("prev_quarter_incidents").cast("double"),
    )
    return q.select(
        F.col("quarter").cast("int"),
        "total_incidents",
        round_mean("raw_severity", 2).alias("avg_quarterly_severity"),
        "customers_affected",
        "prev_quarter_incidents",
        round_half(growth, 2).alias("qoq_growth_pct"),
    )


def _peak(profile: DataFrame, key: str, label, dimension: str, description: str) -> DataFrame:
    return (
        profile.orderBy(F.col("total_incidents").desc(), F.col(key).asc())
        .limit(1)
        .select(
            F.lit(dimension).alias("time_dimension"),
            label.cast("string").alias("peak_time"),
            F.col("total_incidents").alias("peak_incidents"),
            F.lit(description).alias("description"),
        )
    )


def _peaks(log: DataFrame) -> DataFrame:
    """Peaks need event counts alone, at most one per hour, weekday and month."""
    ts = F.col("incident_timestamp")
    slots = log.filter(ts.isNotNull()).groupBy(
        F.hour(ts).alias("hour_of_day"), weekday0(ts).alias("day_of_week"), F.month(ts).alias("month_of_year")
    ).agg(F.count(F.lit(1)).alias("n"))

    def totals(key):
        return slots.groupBy(key).agg(F.sum("n").cast("bigint").alias("total_incidents"))

    day_name = F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.col("day_of_week") + 1)
    month_name = F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.col("month_of_year"))
    return (
        _peak(totals("hour_of_day"), "hour_of_day", F.col("hour_of_day"), "Hourly", "Peak attack hour")
        .unionByName(_peak(totals("day_of_week"), "day_of_week", day_name, "Daily", "Peak attack day"))
        .unionByName(_peak(totals("month_of_year"), "month_of_year", month_name, "Monthly", "Peak attack month"))
    )


def seasonal_peaks(log: DataFrame) -> DataFrame:
    """Busiest hour, weekday and month (ties go to the lowest number).

    The three peaks derive from one aggregation of the log into time slots.
    """
    return _peaks(log)


def seasonal_report(log: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """A JSON summary row of peaks and totals, then one JSON row per hour of day."""
    json_opts = {"ignoreNullFields": "false"}
    hourly = _hourly_from(base_groups(log))
    peaks = _peaks(log).agg(
        *[
            F.max(F.when(F.col("time_dimension") == dim, F.col("peak_time"))).alias(name)
            for dim, name in (("Hourly", "peak_hour"), ("Daily", "peak_day"), ("Monthly", "peak_month"))
        ]
    )
    totals = hourly.agg(
        F.sum("total_incidents").cast("bigint").alias("total_incidents"),
        round_mean(F.avg("raw_severity"), 2).alias("avg_severity"),
    )
    summary = peaks.crossJoin(totals).select(
        F.lit("Summary").alias("analysis_type"),
        F.to_json(
            F.struct("peak_hour", "peak_day", "peak_month", "total_incidents", "avg_severity"), json_opts
        ).alias("trend_summary"),
    )
    rows = hourly.select(
        F.lit("Hourly Distribution").alias("analysis_type"),
        F.to_json(
            F.struct(
                F.col("hour_of_day").cast("int").alias("hour"),
                F.col("total_incidents").alias("incidents"),
                round_mean("raw_severity", 2).alias("severity"),
                F.col("customers_affected").alias("customers"),
            ),
            json_opts,
        ).alias("trend_summary"),
    )
    return summary.unionByName(rows).select("*", ts_lit(as_of).alias("analysis_timestamp"))
