"""Physical-plan properties, approximate reach accuracy, and the JSON report."""

import json

import pytest
from pyspark.sql import functions as F

from riskweave.plans import accounts, security
from riskweave.plans.reference import reference_sql
from tests.conftest import duck_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [security.incident_profile, security.attack_chains, security.next_attack_forecast, security.seasonal_report,
     accounts.customer_profile, accounts.top_threat_ips, accounts.attack_histograms],
)
def test_no_python_evaluation_in_plans(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = security.security_kpis(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "destination_ip_address" not in plan and "geo_location_data" not in plan


def test_approximate_reach_within_five_percent_and_repeatable(spark, sf_mid):
    from riskweave.plans.common import staged_log

    approx = security.approx_ip_reach(spark, sf_mid)
    exact = (
        staged_log(spark, sf_mid)
        .filter(F.col("source_ip").isNotNull())
        .groupBy("source_ip")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("c"),
             F.countDistinct(F.to_date("incident_timestamp")).alias("d"))
    )
    j = approx.join(exact, "source_ip", "full")
    assert j.filter(F.col("n").isNull() | F.col("total_incidents").isNull()).count() == 0
    assert j.filter(F.col("n") != F.col("total_incidents")).count() == 0
    off = j.filter(
        (F.abs(F.col("approx_customers") - F.col("c")) > 0.05 * F.col("c"))
        | (F.abs(F.col("approx_days") - F.col("d")) > 0.05 * F.col("d"))
    ).count()
    assert off == 0
    again = security.approx_ip_reach(spark, sf_mid)
    assert again.exceptAll(approx).count() == 0


def test_seasonal_report_json_matches_profiles(spark, sf_small):
    rows = security.seasonal_report(spark, sf_small).collect()
    assert all(r.analysis_timestamp.year == 2026 for r in rows)
    summary = [json.loads(r.trend_summary) for r in rows if r.analysis_type == "Summary"]
    hourly = sorted((json.loads(r.trend_summary) for r in rows if r.analysis_type == "Hourly Distribution"),
                    key=lambda d: d["hour"])
    _, expected = duck_rows(reference_sql("hourly_pattern"), sf_small)
    expected = sorted(expected)
    assert [(h["hour"], h["incidents"], h["severity"], h["customers"]) for h in hourly] == [
        (e[0], e[1], e[2], e[3]) for e in expected
    ]
    _, peaks = duck_rows(reference_sql("seasonal_peaks"), sf_small)
    peak = {p[0]: p[1] for p in peaks}
    assert len(summary) == 1
    s = summary[0]
    assert (s["peak_hour"], s["peak_day"], s["peak_month"]) == (peak["Hourly"], peak["Daily"], peak["Monthly"])
    assert s["total_incidents"] == sum(e[1] for e in expected)
    assert set(s) == {"peak_hour", "peak_day", "peak_month", "total_incidents", "avg_severity"}


def test_distinct_values_carry_no_other_features(spark, sf_small):
    entries = [line for line in _plan(security.threat_features(spark, sf_small)).splitlines() if "source_ip#" in line]
    assert any("Aggregate(keys=" in line for line in entries)
    assert not any("Aggregate(keys=" in line and "avg(" in line for line in entries)
