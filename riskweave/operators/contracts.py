"""Contracts: recurring revenue that starts and ends per month, and each account's journey."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.config import AS_OF
from riskweave.functions.exprs import count_if, date_lit
from riskweave.operators.health import latest_per_customer
from riskweave.operators.staging import enrich_feedback

KEY = "customer_id"


def conformed_id(customer_id: str | Column) -> Column:
    """``CUST410`` as ``CUST_000000410``; every other id as it is."""
    c = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    return F.when(c.rlike(r"^CUST[0-9]{1,9}\z"), F.concat(F.lit("CUST_"), F.lpad(F.substring(c, 5, 9), 9, "0"))).otherwise(c)


def contract_revenue_bridge(accounts: DataFrame, first_month: date = date(2025, 1, 1), months: int = 24) -> DataFrame:
    """Revenue under contract at the start and end of each month per account manager, and what changed.

    An account is under contract from its start date (null: always) until the day before
    its end date (null: for ever).  Accounts with the same manager and the same months are
    summed before they are spread over the months.
    """

    def month_starts_before(day: str, unknown: int) -> Column:
        months_after = (F.year(day) - first_month.year) * 12 + F.month(day) - first_month.month
        number = months_after + F.when(F.dayofmonth(day) > 1, 1).otherwise(0)
        known = F.greatest(F.lit(0), F.least(F.lit(months + 1), number))
        return F.when(F.col(day).isNull(), unknown).otherwise(known)

    groups = accounts.groupBy(
        "account_manager",
        month_starts_before("contract_start_date", 0).alias("start"),
        month_starts_before("contract_end_date", months + 1).alias("end"),
    ).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("monthly_recurring_revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )
    spread = groups.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
    under = lambda i: (F.col("start") <= i) & (i < F.col("end"))
    opening, closing = under(F.col("i")), under(F.col("i") + 1)
    parts = {"opening": opening, "started": closing & ~opening, "ended": opening & ~closing, "closing": closing}
    total = lambda part, column: F.sum(F.when(parts[part], F.col(column)).otherwise(F.lit(0)))
    return (
        spread.groupBy("i", "account_manager")
        .agg(
            *(total(part, "accounts").cast("bigint").alias(f"{part}_accounts") for part in parts),
            *(total(part, "revenue").cast("decimal(20,2)").alias(f"{part}_revenue") for part in parts),
        )
        .withColumn("month", F.add_months(date_lit(first_month), F.col("i")))
        .select("month", "account_manager", *(f"{part}_{x}" for x in ("accounts", "revenue") for part in parts))
    )


def unmatched_contract_events(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Contract events whose customer is no account, as they were recorded."""
    known = accounts.select(F.col(KEY).alias("_known"))
    return events.join(known, conformed_id(KEY) == F.col("_known"), "left_anti")


def customer_journey(accounts: DataFrame, events: DataFrame, feedback: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Per account: contract changes, revenue gained and lost, renewal outlook and days to contract end."""
    impact, revenue = F.col("impact_on_health"), F.col("revenue_impact").cast("bigint")
    changes = events.groupBy(conformed_id(KEY).alias(KEY)).agg(
        F.count(F.lit(1)).alias("contract_events"),
        count_if(impact == "Positive").alias("positive_events"),
        count_if(impact == "Negative").alias("negative_events"),
        F.sum(F.greatest(revenue, F.lit(0))).alias("expansion_revenue"),
        F.sum(F.least(revenue, F.lit(0))).alias("lost_revenue"),
        F.max(F.struct("event_date", "event_id", "event_type")).alias("latest"),
    )
    survey = enrich_feedback(
        latest_per_customer(
            feedback,
            ["feedback_date", "nps_score", "likelihood_to_renew"],
            ["likelihood_to_renew", "product_satisfaction", "support_satisfaction"],
        )
    )
    counts = ("contract_events", "positive_events", "negative_events", "expansion_revenue", "lost_revenue")
    return (
        accounts.select(KEY, "contract_end_date")
        .join(changes, KEY, "left")
        .join(survey, KEY, "left")
        .select(
            KEY,
            *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts),
            F.col("latest.event_type").alias("latest_event_type"),
            F.col("latest.event_date").alias("latest_event_date"),
            "likelihood_to_renew",
            "renewal_risk",
            F.datediff("contract_end_date", date_lit(as_of)).alias("days_to_contract_end"),
        )
    )
