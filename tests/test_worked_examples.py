"""Small logs with results worked out by hand, with values on both sides of thresholds."""

from datetime import datetime
from decimal import Decimal

import pytest

from riskweave.operators import  reports, seasonal, staging

DEFAULTS = {
    "incident_id": 1,
    "customer_id": "C1",
    "event_timestamp": datetime(2025, 3, 2, 10),
    "source_ip_address": "10.0.0.1",
    "protocol": "TCP",
    "attack_type": "Malware",
    "severity_level": "Low",
    "action_taken": "Logged",
    "malware_indicators": None,
    "anomaly_scores": 50.0,
    "alerts_warnings": None,
    "log_source": "Firewall",
    "network_segment": "Segment A",
    "geo_location_data": "Leeds, UK",
}
SCHEMA = (
    "incident_id long, customer_id string, event_timestamp timestamp_ntz, source_ip_address string, "
    "destination_ip_address string, source_port int, destination_port int, protocol string, attack_type string, "
    "attack_signature string, severity_level string, action_taken string, malware_indicators string, "
    "anomaly_scores double, alerts_warnings string, log_source string, network_segment string, geo_location_data string"
)


def staged(spark, events):
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    rows = [{"incident_id": i} | event for i, event in enumerate(events, 1)]
    return staging.stage_incident_log(
        spark.createDataFrame([tuple((DEFAULTS | row).get(name) for name in names) for row in rows], SCHEMA)
    )


def rows(df):
    return [tuple(row) for row in df.collect()]


@pytest.fixture(scope="module")
def two_customers(spark):
    """C1 on a Sunday in March; C2 on a Monday in August, with the event logged twice."""
    at = lambda hour, minute=0, second=0: datetime(2025, 3, 2, hour, minute, second)
    event = lambda time, attack, severity: {"event_timestamp": time, "attack_type": attack, "severity_level": severity}
    copy = event(datetime(2025, 8, 4, 10, 15), "Malware", "Medium") | {
        "incident_id": 9, "customer_id": "C2", "source_ip_address": "10.0.0.2"
    }
    return staged(spark, [
        event(at(10), "Intrusion", "High"),
        event(at(11), "Malware", "High"),
        event(at(13), "DDoS", "Low"),
        event(at(13, 30), "Intrusion", "Critical"),
        event(at(15, 30, 1), "Malware", "Low"),
        copy,
        copy,
    ]).cache()


def test_seasonal_profiles(two_customers):
    # severities are means over groups, so the event logged twice weighs as much as any other
    assert sorted(rows(seasonal.hourly_pattern(two_customers))) == [
        (10, 3, 2.5, 2, 2, 0, 1),
        (11, 1, 3.0, 1, 1, 0, 0),
        (13, 2, 2.5, 1, 0, 1, 1),
        (15, 1, 1.0, 1, 1, 0, 0),
    ]
    assert sorted(rows(seasonal.weekday_pattern(two_customers))) == [("Monday", 1, 2, 2.0, 1), ("Sunday", 0, 5, 2.4, 1)]
    assert sorted(rows(seasonal.monthly_pattern(two_customers))) == [("August", 8, 2, 2.0, 1), ("March", 3, 5, 2.4, 1)]
    assert sorted(rows(seasonal.quarterly_growth(two_customers))) == [(1, 5, 2.4, 1, None, None), (3, 2, 2.0, 1, 5, -60.0)]
    assert sorted(rows(seasonal.seasonal_peaks(two_customers))) == [
        ("Daily", "Sunday", 5, "Peak attack day"),
        ("Hourly", "10", 3, "Peak attack hour"),
        ("Monthly", "March", 5, "Peak attack month"),
    ]


def test_busiest_addresses_and_customers(two_customers):
    assert rows(reports.top_threat_ips(two_customers).orderBy("rank")) == [
        (1, "10.0.0.1", 5, 1, ["Intrusion", "Malware", "DDoS"], "Intrusion", {"High": 2, "Low": 2, "Critical": 1}, "Suspicious"),
        (2, "10.0.0.2", 2, 1, ["Malware"], "Malware", {"Medium": 2}, "Low Risk"),
    ]
    assert rows(reports.top_attacked_customers(two_customers)) == [
        ("C1", 5, 1, {"Intrusion": 2, "Malware": 2, "DDoS": 1}),
        ("C2", 2, 0, {"Malware": 2}),
    ]
    assert rows(reports.top_attacked_customers(two_customers, k=1).select("customer_id")) == [("C1",)]


def test_ticket_and_account_views(spark):
    tickets = spark.createDataFrame(
        [("Login", 4.0, "Resolved", True), ("Login", 4.5, "Closed", False), (None, 9.0, None, None),
         ("Billing", None, "Open", True), ("Access", None, "resolved", False)],
        "category string, resolution_time_hours double, status string, escalated boolean",
    )
    assert rows(reports.resolution_drivers(tickets)) == [
        ("General", 9.0, 1), ("Login", 4.3, 2), ("Access", 0.0, 0), ("Billing", 0.0, 0)
    ]
    assert sorted(rows(reports.ticket_status_breakdown(tickets))) == [("Escalated", 2), ("Pending", 4), ("Resolved", 1)]
    accounts = spark.createDataFrame([("high",), ("High",), ("low",), (None,), ("low",)], "risk_score string")
    assert sorted(rows(reports.risk_distribution(accounts))) == [("High Risk", 1), ("Low Risk", 2), ("Medium Risk", 0)]


def test_no_revenue_at_risk_is_zero(spark):
    scores = "health_category string, customer_health_score double, monthly_recurring_revenue decimal(10,2)"
    tickets = spark.createDataFrame([], "resolution_time_hours double, escalated boolean, satisfaction_score double")
    cases = "mean_time_to_detect_minutes double, mean_time_to_respond_minutes double, false_positive boolean"
    usage = spark.createDataFrame([], "feature_adoption_score double, license_utilization_pct double")

    def at_risk(rows):
        row = reports.executive_summary(
            spark.createDataFrame(rows, scores), tickets, spark.createDataFrame([], cases), usage
        ).first()
        return row.at_risk_customers, row.revenue_at_risk, row.revenue_at_risk_pct

    champion = ("Champion", 90.0, Decimal(300))
    assert at_risk([champion]) == (0, 0.0, 0.0)
    assert at_risk([champion, ("At Risk", 10.0, None)]) == (1, 0.0, 0.0)
    assert at_risk([champion, ("At Risk", 10.0, Decimal(100)), ("At Risk", 9.0, None)]) == (2, 100.0, 25.0)
    assert at_risk([]) == (0, 0.0, None)
