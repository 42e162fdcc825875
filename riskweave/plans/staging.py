"""Staging jobs: typed and enriched views of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators import staging
from riskweave.plans.common import raw, staged_cases


def stage_customers(spark: SparkSession, base: str) -> DataFrame:
    """Typed customer view of the accounts table."""
    return staging.stage_customers(raw(spark, base, "accounts"))


def stage_incident_log(spark: SparkSession, base: str) -> DataFrame:
    """Renamed, typed and classified security log."""
    return staging.stage_incident_log(raw(spark, base, "security_events"))


def stage_incident_slim(spark: SparkSession, base: str) -> DataFrame:
    """Six-column log view with a three-place decimal anomaly score."""
    return staging.stage_incident_slim(raw(spark, base, "security_events"))


def stage_incident_cases(spark: SparkSession, base: str) -> DataFrame:
    """Typed incident cases with normalised severity and resolution hours."""
    return staged_cases(spark, base)


def enrich_incident_cases(spark: SparkSession, base: str) -> DataFrame:
    """Staged cases plus resolution flag, total response time, numeric severity."""
    return staging.enrich_incident_cases(staged_cases(spark, base))


def enrich_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Tickets plus resolution flag and fractional days to resolve."""
    return staging.enrich_tickets(raw(spark, base, "tickets"))


def enrich_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Survey rows plus composite satisfaction and renewal risk."""
    return staging.enrich_feedback(raw(spark, base, "feedback"))


def tickets_from_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Tickets plus one Incident Generated ticket per high or critical case."""
    return staging.tickets_from_incidents(staged_cases(spark, base), raw(spark, base, "tickets"))
