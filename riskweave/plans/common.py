"""Inputs shared by the jobs: the raw tables of a folder and their staged forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators import staging
from riskweave.sources.tables import read_raw


def raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_raw(spark, base, name)


def staged_log(spark: SparkSession, base: str) -> DataFrame:
    """The staged security log of ``base``."""
    return staging.stage_incident_log(read_raw(spark, base, "security_events"))


def staged_cases(spark: SparkSession, base: str) -> DataFrame:
    return staging.stage_incident_cases(read_raw(spark, base, "incidents"))
