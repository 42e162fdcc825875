"""Jobs over time: campaigns, surges, evidence before cases, alert episodes, contract changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators import contracts, episodes
from riskweave.plans.common import raw, staged_cases, staged_log
from riskweave.sources import sinks


def attack_campaigns(spark: SparkSession, base: str) -> DataFrame:
    """Runs of events from one source address that hit at least three customers."""
    return episodes.attack_campaigns(staged_log(spark, base))


def incident_surges(spark: SparkSession, base: str) -> DataFrame:
    """Days on which a customer has far more events than in the four weeks before."""
    return episodes.incident_surges(staged_log(spark, base))


def case_event_evidence(spark: SparkSession, base: str) -> DataFrame:
    """How early an attack was visible in the network events before its incident case."""
    return episodes.case_event_evidence(staged_cases(spark, base), staged_log(spark, base))


def alert_episodes(spark: SparkSession, base: str) -> DataFrame:
    """When each account's alerts came up, how long they stayed, and which are open."""
    return episodes.alert_episodes(spark.read.parquet(f"{base}/alert_log.parquet"))


def contract_revenue_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Recurring revenue that started, ended or comes up for renewal, per manager and month."""
    return contracts.contract_revenue_bridge(raw(spark, base, "accounts"))


def customer_journey(spark: SparkSession, base: str) -> DataFrame:
    """Contract changes and renewal outlook per account.

    Contract events that match no account are published as ``unmatched_contract_events``.
    """
    accounts, events = raw(spark, base, "accounts"), raw(spark, base, "contract_events")
    sinks.materialize(contracts.unmatched_contract_events(accounts, events), "unmatched_contract_events")
    return contracts.customer_journey(accounts, events, raw(spark, base, "feedback"))
