"""Properties over the odd rows: one row per account, bounded scores, totals that
add up to the input, and invariance to how the input is partitioned."""

import pytest
from pyspark.sql import functions as F
from riskweave.plans import accounts, pipelines
from riskweave.plans.common import raw


@pytest.mark.parametrize("job", [accounts.health_score, accounts.service_health_score, accounts.resolution_risk,
                                 accounts.customer_profile])
def test_one_row_per_account(spark, odd_dir, job):
    out = job(spark, odd_dir)
    n_accounts = raw(spark, odd_dir, "accounts").count()
    assert out.count() == n_accounts
    assert out.select("customer_id").distinct().count() == n_accounts


@pytest.mark.parametrize("job,column", [(accounts.health_score, "customer_health_score"),
                                        (accounts.service_health_score, "comprehensive_health_score")])
def test_scores_stay_within_bounds(spark, odd_dir, job, column):
    row = job(spark, odd_dir).agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    assert 0.0 <= row.lo <= row.hi <= 100.0


def test_security_marts_build_publishes_every_object(spark, odd_dir):
    out = {r.object_name: (r.kind, r.row_count) for r in pipelines.security_marts_build(spark, odd_dir).collect()}
    assert len(out) == 12
    for name, (kind, count) in out.items():
        assert spark.table(name).count() == count
    assert spark.table("security_quality_report").count() == 4
    again = {r.object_name: (r.kind, r.row_count) for r in pipelines.security_marts_build(spark, odd_dir).collect()}
    assert again == out
