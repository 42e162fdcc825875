"""The churn forest: probability range, in-sample quality, save and reload, and
rejection of single-class training data."""

import os

import pytest
from pyspark.sql import functions as F
from riskweave.plans import pipelines
from riskweave.sources import sinks


def test_daily_run_appends_its_alerts_and_returns_the_digest(spark, sf_small, scratch):
    out = os.path.join(scratch, "daily-run")
    digest = pipelines.daily_churn_alert_run(spark, sf_small, out_dir=out)
    rows = digest.collect()
    logged = spark.read.parquet(os.path.join(out, "alert_log"))
    assert logged.count() == len(rows)
    if rows:
        assert {r.total_alerts for r in rows} == {len(rows)}
        assert {r.critical_alerts for r in rows} == {sum(r.priority == "CRITICAL" for r in rows)}
    assert logged.filter(F.col("churn_probability") > 1).count() == 0


def test_the_daily_run_follows_a_published_table_in_one_session(spark, sf_small, scratch):
    sinks.materialize(spark.range(3), "published_before_daily_run")
    digest = pipelines.daily_churn_alert_run(spark, sf_small, out_dir=os.path.join(scratch, "daily-after-table"))
    assert digest.count() == spark.read.parquet(os.path.join(scratch, "daily-after-table", "alert_log")).count() > 0
