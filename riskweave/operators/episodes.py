"""What belongs together in time: campaigns of one source address, unusually busy days,
events that preceded an incident case, and alerts that stay up over several runs.

Events are counted per hour or day before any window or join sees them, so the rows of
the busiest address or customer are bounded by the length of the log, not its volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.exprs import count_if, minutes_between, round_half

KEY = "customer_id"


def _hour_number(time: str | Column) -> Column:
    """Hours since 1970, without the session's time zone."""
    return F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(time)


def attack_campaigns(log: DataFrame, gap_minutes: int = 60, min_customers: int = 3) -> DataFrame:
    """Unbroken runs of events from one source address that hit several customers.

    ``log`` is the staged security log; copies of an event count once, and events without
    address or time don't count.  An event more than ``gap_minutes`` (60 or more)
    after the one before starts a new run.  Events of one clock hour always belong
    together, so runs are found among hours.
    """
    if gap_minutes < 60:
        raise ValueError("gap_minutes must be at least 60, as events of one hour are taken together")
    events = (
        log.filter(F.col("source_ip").isNotNull() & F.col("incident_timestamp").isNotNull())
        .select("incident_id", "source_ip", KEY, "incident_timestamp", "severity_level", "response_category")
        .distinct()
    )
    per_customer = events.groupBy("source_ip", _hour_number("incident_timestamp").alias("hour"), KEY).agg(
        F.min("incident_timestamp").alias("first"),
        F.max("incident_timestamp").alias("last"),
        F.count(F.lit(1)).alias("n"),
        count_if(F.col("severity_level") == "Critical").alias("critical"),
        count_if(F.col("response_category") == "Prevented").alias("prevented"),
    )
    hours = per_customer.groupBy("source_ip", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("source_ip").orderBy("hour")
    gap = minutes_between(F.lag("last").over(in_order), "first")
    runs = hours.withColumn("starts", F.when(gap.isNull() | (gap > gap_minutes), F.col("first"))).select(
        "source_ip", "hour", F.last("starts", ignorenulls=True).over(in_order).alias("started_at")
    )
    return (
        per_customer.join(runs, ["source_ip", "hour"])
        .groupBy("source_ip", "started_at", KEY)
        .agg(F.max("last").alias("last"), *(F.sum(c).alias(c) for c in ("n", "critical", "prevented")))
        .groupBy("source_ip", "started_at")
        .agg(
            F.max("last").alias("ended_at"),
            F.sum("n").alias("incidents"),
            F.count(KEY).alias("customers_affected"),
            F.sum("critical").alias("critical_incidents"),
            F.sum("prevented").alias("prevented_incidents"),
        )
        .filter(F.col("customers_affected") >= min_customers)
    )


def incident_surges(log: DataFrame, days: int = 28, deviations: float = 3.0, min_incidents: int = 5) -> DataFrame:
    """Dates on which a customer has far more events than in the ``days`` before.

    Days without events count as 0 in the mean and the sample deviation, also those before
    a customer's first event.  Both come from running sums of whole numbers, so they don't
    depend on how the log is partitioned.
    """
    daily = (
        log.filter(F.col(KEY).isNotNull() & F.col("incident_timestamp").isNotNull())
        .groupBy(KEY, F.to_date("incident_timestamp").alias("incident_date"))
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            count_if(F.col("severity_level") == "Critical").alias("critical_incidents"),
        )
        .withColumn("day", F.datediff("incident_date", F.lit("1970-01-01").cast("date")))
    )
    before = Window.partitionBy(KEY).orderBy("day").rangeBetween(-days, -1)
    total = F.coalesce(F.sum("incidents").over(before), F.lit(0))
    # Decimals, as the squares of busy days may not fit into 64 bits.
    count = F.col("incidents").cast("decimal(19,0)")
    squares = F.coalesce(F.sum((count * count).cast("decimal(28,0)")).over(before), F.lit(0)).cast("decimal(38,0)")
    spread = (squares * days - (F.col("total").cast("decimal(19,0)") * F.col("total").cast("decimal(19,0)"))).cast("double")
    return (
        daily.withColumn("total", total)
        .withColumn("squares", squares)
        .withColumn("baseline_mean", F.col("total") / F.lit(float(days)))
        .withColumn("baseline_deviation", F.sqrt(spread / F.lit(float(days * (days - 1)))))
        .withColumn("threshold", round_half(F.col("baseline_mean") + F.lit(deviations) * F.col("baseline_deviation"), 6))
        .filter((F.col("incidents") >= min_incidents) & (F.col("incidents") > F.col("threshold")))
        .select(
            KEY, "incident_date", "incidents", "critical_incidents", "baseline_mean", "baseline_deviation", "threshold"
        )
    )


def case_event_evidence(cases: DataFrame, log: DataFrame) -> DataFrame:
    """Per incident case, the customer's network events in the 24 hours up to its detection.

    Whole hours come from hourly counts; only the first and last hour of a case are
    compared event by event.  Cases without evidence stay, with counts of 0.
    """
    events = (
        log.filter(F.col(KEY).isNotNull() & F.col("incident_timestamp").isNotNull())
        .select("incident_id", KEY, F.col("incident_timestamp").alias("first"), "severity_level")
        .distinct()
        .select(KEY, _hour_number("first").alias("hour"), "first", (F.col("severity_level") == "Critical").alias("critical"))
        # Events of one moment are one row.
        .groupBy(KEY, "hour", "first")
        .agg(F.count(F.lit(1)).alias("n"), count_if(F.col("critical")).alias("critical"))
    )
    hourly = events.groupBy(KEY, "hour").agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.sum("critical").alias("critical"))
    cases = cases.select("incident_id", KEY, "severity", "detection_time").dropDuplicates(["incident_id"])
    at = cases.filter(F.col(KEY).isNotNull()).select("incident_id", KEY, "detection_time", _hour_number("detection_time").alias("at"))
    found = ["incident_id", "first", "n", "critical"]
    whole = at.withColumn("hour", F.explode(F.sequence(F.col("at") - 23, F.col("at") - 1))).join(hourly, [KEY, "hour"]).select(found)
    edges = (
        at.withColumn("hour", F.explode(F.array(F.col("at") - 24, F.col("at"))))
        .join(events, [KEY, "hour"])
        .filter(F.col("first").between(F.col("detection_time") - F.expr("INTERVAL 24 HOURS"), F.col("detection_time")))
        .select(found)
    )
    evidence = whole.unionByName(edges).groupBy("incident_id").agg(
        F.sum("n").alias("n"), F.sum("critical").alias("critical"), F.min("first").alias("first_event_at")
    )
    return cases.join(evidence, "incident_id", "left").select(
        "incident_id",
        KEY,
        "severity",
        "detection_time",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("events_before"),
        F.coalesce("critical", F.lit(0)).cast("bigint").alias("critical_before"),
        "first_event_at",
        minutes_between("first_event_at", "detection_time").alias("minutes_to_detect"),
    )


def alert_episodes(alert_log: DataFrame) -> DataFrame:
    """When an account's alert of a type came up, how long it stayed, and whether it is open.

    Rows logged at one time are a run.  An episode is a series of runs, one after the
    other, that all hold the alert.  The runs are numbered in one task: there is one row
    per run, however many alerts it logged.
    """
    alerts = alert_log.select(KEY, "type", F.col("logged_at").cast("timestamp_ntz").alias("logged_at")).distinct()
    by_time = Window.orderBy("logged_at")
    runs = alerts.select("logged_at").distinct().select(
        "logged_at", F.row_number().over(by_time).alias("run"), F.lead("logged_at").over(by_time).alias("next_run_at")
    )
    alert = Window.partitionBy(KEY, "type")
    return (
        alerts.join(runs, "logged_at")
        .withColumn("series", F.col("run") - F.row_number().over(alert.orderBy("run")))
        .groupBy(KEY, "type", "series")
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("last_seen_at"),
            F.count(F.lit(1)).alias("runs"),
            F.max_by("next_run_at", "run").alias("cleared_at"),
        )
        .select(
            KEY,
            "type",
            F.row_number().over(alert.orderBy("started_at")).cast("bigint").alias("episode"),
            "started_at",
            "last_seen_at",
            "runs",
            "cleared_at",
        )
    )
