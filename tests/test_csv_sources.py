"""Raw folders of header CSV exports: display headers, older column names, bad values."""

import os

from pyspark.sql import functions as F

from riskweave.plans import security
from riskweave.sources.tables import RAW_FORMAT_CONF, read_raw


def _write(path, text):
    with open(path, "w") as fh:
        fh.write(text)


def test_security_log_export_with_display_headers(spark, scratch):
    folder = os.path.join(scratch, "csv-raw")
    os.makedirs(folder, exist_ok=True)
    # Made-up security-log export for the test, with the export's display headers.
    _write(os.path.join(folder, "security_events.csv"),
           "incident_id,customer_id,Timestamp,Source IP Address,Destination IP Address,Source Port,"
           "Destination Port,Protocol,Attack Type,Attack Signature,Severity Level,Action Taken,"
           "Malware Indicators,Anomaly Scores,Alerts/Warnings,Log Source,Network Segment,Geo-location Data\n"
           '1,C1,2025-12-30 10:00:00,10.0.0.1,198.51.100.1,5000,22,TCP,Malware,Known Pattern A,Critical,Blocked,'
           'IoC Detected,91.5,Alert Triggered,Firewall,Segment A,"Moscow, Russia"\n'
           "2,C1,not-a-time,203.0.113.9,198.51.100.1,x,443,UDP,DDoS,,Low,Logged,,12.25,,Server,Segment B,US\n")
    raw = read_raw(spark, folder, "security_events", "csv")
    rows = {r.incident_id: r for r in raw.collect()}
    assert rows[1].event_timestamp.hour == 10 and rows[1].anomaly_scores == 91.5
    assert rows[2].event_timestamp is None and rows[2].source_port is None
    spark.conf.set(RAW_FORMAT_CONF, "csv")
    try:
        profile = security.incident_profile(spark, folder).first()
    finally:
        spark.conf.unset(RAW_FORMAT_CONF)
    assert (profile.total_incidents, profile.critical_incidents, profile.security_risk_level) == (2, 1, "Critical")


def test_older_column_names_are_renamed(spark, scratch):
    folder = os.path.join(scratch, "csv-raw-usage")
    os.makedirs(folder, exist_ok=True)
    _write(os.path.join(folder, "usage_daily.csv"),
           "customer_id,date,daily_active_users,feature_adoption_rate,license_utilization\nC1,2025-12-01,12,0.5,0.7\n")
    row = read_raw(spark, folder, "usage_daily", "csv").first()
    assert str(row.usage_date) == "2025-12-01" and row.daily_active_users == 12
    assert read_raw(spark, folder, "usage_daily", "csv").filter(F.col("license_utilization") == 0.7).count() == 1
