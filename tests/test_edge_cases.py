"""Hand-made edge cases worked out from the rules."""

from datetime import date, datetime

import pytest

from riskweave.operators import  quality, reports, staging
from riskweave.sources.schemas import ACCOUNTS, FEEDBACK, INCIDENTS, SECURITY_EVENTS, TICKETS

AS_OF = datetime(2026, 1, 1)


def event(i, customer="C1", ts=datetime(2025, 12, 20, 10), attack="Malware", severity="Low", action="Blocked",
          source="10.0.0.1", port=443, segment="Segment A", geo="Leeds, UK", anomaly=50.0):
    return {"incident_id": i, "customer_id": customer, "event_timestamp": ts, "source_ip_address": source,
            "destination_ip_address": "198.51.100.1", "source_port": 5000, "destination_port": port,
            "protocol": "TCP", "attack_type": attack, "attack_signature": "Known Pattern B",
            "severity_level": severity, "action_taken": action, "malware_indicators": None,
            "anomaly_scores": anomaly, "alerts_warnings": None, "log_source": "Firewall",
            "network_segment": segment, "geo_location_data": geo}


def log_of(spark, events):
    rows = [tuple(e[f.name] for f in SECURITY_EVENTS.fields) for e in events]
    return staging.stage_incident_log(spark.createDataFrame(rows, SECURITY_EVENTS))


def test_address_and_port_classes(spark):
    events = [event(1, source="172.217.0.1", port=22), event(2, source="192.169.0.1", port=8080),
              event(3, source=None, port=53), event(4, port=1024), event(5, port=1025), event(6, port=None)]
    got = {r.incident_id: (r.ip_classification, r.port_category) for r in log_of(spark, events).collect()}
    assert got == {1: ("Internal", "Remote Access"), 2: ("External", "Web Services"),
                   3: ("External", "Standard Services"), 4: ("Internal", "System Port"),
                   5: ("Internal", "High Port"), 6: ("Internal", "System Port")}


def test_unknown_severity_scores_zero_in_the_log_and_null_in_cases(spark):
    assert log_of(spark, [event(1, severity="Severe")]).first().severity_score == 0
    cases = spark.createDataFrame([("I1", "C1", "Malware", "severe", None, None, None, None, None, None, None, None)],
                                  INCIDENTS)
    assert staging.enrich_incident_cases(staging.stage_incident_cases(cases)).first().severity_score is None


def _accounts(spark, util=None):
    return spark.createDataFrame([("C1", "Acme", "Tech", None, "low", None, None, util, None, None, None)], ACCOUNTS)


def _cases(spark, n):
    rows = [(f"I{i}", "C1", "Malware", "High", None, None, None, None, "Open", False, 1.0, 2.0) for i in range(n)]
    return spark.createDataFrame(rows, INCIDENTS)


def test_resolution_hour_means_of_the_two_summaries(spark):
    rows = [("T1", "Resolved", 10.0), ("T2", "Resolved", None), ("T3", "Open", 30.0)]
    tickets = spark.createDataFrame(
        [(t, "C1", "Customer Generated", "Low", None, s, date(2025, 12, 1), None, h, False, None, None)
         for t, s, h in rows], TICKETS)
    accounts, cases = _accounts(spark), staging.stage_incident_cases(_cases(spark, 1))
    fb = spark.createDataFrame([], FEEDBACK)
    assert reports.operations_summary(accounts, tickets, cases, fb).first().avg_resolution_hours == 5.0
    assert reports.portfolio_overview(accounts, tickets, cases, fb).first().avg_resolution_time == 20.0


def test_histograms_fill_every_slot(spark):
    out = reports.attack_histograms(log_of(spark, [event(1)])).collect()
    hours = [r for r in out if r.dimension == "hour"]
    days = [r for r in out if r.dimension == "weekday"]
    assert len(hours) == 24 and len(days) == 7
    assert sum(r.incidents > 0 for r in hours) == 1 and sum(r.incidents > 0 for r in days) == 1


def test_duplicate_groups_and_empty_log(spark):
    ts = datetime(2025, 12, 30)
    dups = [event(i, ts=ts) for i in range(3)]
    row = quality.check_duplicates(log_of(spark, dups)).first()
    assert (row.test_result, row.violations) == ("FAIL", 1)
    empty = log_of(spark, [])
    got = {r.test_name: (r.test_result, r.violations) for r in quality.quality_report(empty).collect()}
    assert got == {"Data Freshness Check": ("FAIL", None), "Missing Critical Fields": ("PASS", 0),
                   "Anomaly Score Range": ("PASS", 0), "Duplicate Incidents": ("PASS", 0)}
