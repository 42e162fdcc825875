"""Account jobs: health scores, risk tiers, profiles and portfolio summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators import health, reports, staging
from riskweave.plans.common import raw, staged_cases, staged_log


def health_scores(spark: SparkSession, base: str) -> DataFrame:
    return health.health_score(
        raw(spark, base, "accounts"),
        raw(spark, base, "tickets"),
        raw(spark, base, "incidents"),
        raw(spark, base, "product_usage"),
        raw(spark, base, "feedback"),
    )


def health_score(spark: SparkSession, base: str) -> DataFrame:
    """Four-part weighted health score and category per account."""
    return health_scores(spark, base)


def service_health_score(spark: SparkSession, base: str) -> DataFrame:
    """Five-part service health score per account."""
    return health.service_health_score(
        raw(spark, base, "accounts"), raw(spark, base, "tickets"), raw(spark, base, "incidents"),
        raw(spark, base, "feedback"),
    )


def resolution_risk(spark: SparkSession, base: str, critical_level: str = "Critical") -> DataFrame:
    """Risk tier per account from critical cases and mean resolution hours."""
    customers = staging.stage_customers(raw(spark, base, "accounts"))
    return health.resolution_risk(customers, staged_cases(spark, base), critical_level)


def risk_revenue_summary(spark: SparkSession, base: str) -> DataFrame:
    """Accounts and mean monthly revenue per resolution-risk tier."""
    return health.risk_revenue_summary(resolution_risk(spark, base))


def customer_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per-account profile: NPS, renewal, activity counts, health, hours, SLA share."""
    return reports.customer_profile(
        raw(spark, base, "accounts"),
        raw(spark, base, "tickets"),
        staged_log(spark, base),
        staged_cases(spark, base),
        raw(spark, base, "feedback"),
        health_scores(spark, base),
    )


def portfolio_profile(spark: SparkSession, base: str) -> DataFrame:
    """The profile metrics for the whole portfolio in one row."""
    return reports.portfolio_profile(
        customer_profile(spark, base), raw(spark, base, "tickets"), staged_cases(spark, base)
    )


def _account_tables(spark: SparkSession, base: str) -> list[DataFrame]:
    """Accounts, tickets, staged security log and surveys."""
    accounts, tickets, feedback = (raw(spark, base, name) for name in ("accounts", "tickets", "feedback"))
    return [accounts, tickets, staged_log(spark, base), feedback]


def high_risk_factors(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """First k high-risk accounts with revenue and risk reasons."""
    return reports.high_risk_factors(*_account_tables(spark, base), k)


def low_satisfaction_customers(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k accounts with the lowest NPS at or below 5."""
    return reports.low_satisfaction_customers(*_account_tables(spark, base), k)


def risk_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Accounts per account-risk tier."""
    return reports.risk_distribution(raw(spark, base, "accounts"))


def ticket_status_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Resolved, escalated and pending ticket counts."""
    return reports.ticket_status_breakdown(raw(spark, base, "tickets"))


def resolution_drivers(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Ticket categories with the longest mean resolution time."""
    return reports.resolution_drivers(raw(spark, base, "tickets"), k)


def operations_summary(spark: SparkSession, base: str) -> DataFrame:
    """Console operations summary in one row."""
    return reports.operations_summary(
        raw(spark, base, "accounts"), raw(spark, base, "tickets"), staged_cases(spark, base),
        raw(spark, base, "feedback"),
    )


def portfolio_overview(spark: SparkSession, base: str) -> DataFrame:
    """Eleven portfolio totals of the web overview."""
    return reports.portfolio_overview(
        raw(spark, base, "accounts"), raw(spark, base, "tickets"), staged_cases(spark, base),
        raw(spark, base, "feedback"),
    )


def security_posture(spark: SparkSession, base: str) -> DataFrame:
    """One-row security posture of the whole log."""
    return reports.security_posture(staged_log(spark, base))


def top_threat_ips(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k busiest source addresses with reach, attack order and severities."""
    return reports.top_threat_ips(staged_log(spark, base), k)


def attack_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Event counts by attack type, severity, hour and weekday."""
    return reports.attack_histograms(staged_log(spark, base))


def segment_overview(spark: SparkSession, base: str) -> DataFrame:
    """Per segment: events, distinct customers, count maps and a label."""
    return reports.segment_overview(staged_log(spark, base))


def top_attacked_customers(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k customers with the most critical, then most, events."""
    return reports.top_attacked_customers(staged_log(spark, base), k)
