"""Security-mart jobs over the security log of a raw-table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators import clustering, quality, seasonal, security, sequences
from riskweave.plans.common import staged_log


def incident_profile(spark: SparkSession, base: str) -> DataFrame:
    """Which customers carry the most security risk: per-customer profile and tier."""
    return security.incident_profile(staged_log(spark, base))


def daily_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Customer-day summary with means of group means and 7-active-day moving averages."""
    return security.daily_incidents(staged_log(spark, base))


def ip_reputation(spark: SparkSession, base: str) -> DataFrame:
    """Threat tier, primary attack and activity status per source address."""
    return security.ip_reputation(staged_log(spark, base))


def segment_risk(spark: SparkSession, base: str) -> DataFrame:
    """Attack, severity, protocol and source mix and risk level per network segment."""
    return security.segment_risk(staged_log(spark, base))


def security_kpis(spark: SparkSession, base: str) -> DataFrame:
    """One KPI row: totals, recency windows, rates, response proxy and trends."""
    return security.security_kpis(staged_log(spark, base))


def attack_chains(spark: SparkSession, base: str) -> DataFrame:
    """Every event with the customer's neighbouring attacks and gaps in minutes."""
    return sequences.attack_chains(staged_log(spark, base))


def attack_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Counts, mean gap and first/last time of within-hour attack transitions."""
    return sequences.attack_transitions(sequences.attack_chains(staged_log(spark, base)))


def attack_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Escalation patterns per customer with variety means and modal times."""
    return sequences.attack_patterns(sequences.attack_chains(staged_log(spark, base)))


def next_attack_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Heuristic likelihood, severity and timing of each customer's next attack."""
    return sequences.next_attack_forecast(staged_log(spark, base))


def threat_features(spark: SparkSession, base: str) -> DataFrame:
    """Twelve behavioural features per customer."""
    return clustering.threat_features(staged_log(spark, base))


def threat_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Rule-based threat segment and composite score per customer."""
    return clustering.threat_clusters(clustering.threat_features(staged_log(spark, base)))


def cluster_summary(spark: SparkSession, base: str) -> DataFrame:
    """Size, mean profile, priority and advice per threat segment."""
    features = clustering.threat_features(staged_log(spark, base))
    return clustering.cluster_summary(clustering.threat_clusters(features))


def approx_ip_reach(spark: SparkSession, base: str) -> DataFrame:
    """Exact events and sketch-estimated distinct customers and days per address."""
    return clustering.approx_ip_reach(staged_log(spark, base))


def hourly_pattern(spark: SparkSession, base: str) -> DataFrame:
    """Incident profile by hour of day."""
    return seasonal.hourly_pattern(staged_log(spark, base))


def weekday_pattern(spark: SparkSession, base: str) -> DataFrame:
    """Incident profile by weekday."""
    return seasonal.weekday_pattern(staged_log(spark, base))


def monthly_pattern(spark: SparkSession, base: str) -> DataFrame:
    """Incident profile by month of year, all years pooled."""
    return seasonal.monthly_pattern(staged_log(spark, base))


def quarterly_growth(spark: SparkSession, base: str) -> DataFrame:
    """Incident profile by quarter with growth over the previous quarter present."""
    return seasonal.quarterly_growth(staged_log(spark, base))


def seasonal_peaks(spark: SparkSession, base: str) -> DataFrame:
    """Busiest hour, weekday and month."""
    return seasonal.seasonal_peaks(staged_log(spark, base))


def seasonal_report(spark: SparkSession, base: str) -> DataFrame:
    """JSON summary of peaks and totals plus one JSON row per hour."""
    return seasonal.seasonal_report(staged_log(spark, base))


def check_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Check: the log holds an event from the last seven days."""
    return quality.check_freshness(staged_log(spark, base))


def check_required_fields(spark: SparkSession, base: str) -> DataFrame:
    """Check: no event lacks customer, attack type or severity."""
    return quality.check_required_fields(staged_log(spark, base))


def check_anomaly_range(spark: SparkSession, base: str) -> DataFrame:
    """Check: anomaly scores lie within 0-100."""
    return quality.check_anomaly_range(staged_log(spark, base))


def check_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Check: (customer, time, source, attack) keys seen more than once."""
    return quality.check_duplicates(staged_log(spark, base))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """All four data-quality checks of the log in one table."""
    return quality.quality_report(staged_log(spark, base))
