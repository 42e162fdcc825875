"""Declared schemas of the raw tables.

Readers apply these by column name, so files with extra columns or another
column order still load, and types never depend on inference.
"""

from pyspark.sql import types as T

ACCOUNTS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("monthly_recurring_revenue", T.DecimalType(10, 2)),
        T.StructField("risk_score", T.StringType()),
        T.StructField("contract_start_date", T.DateType()),
        T.StructField("contract_end_date", T.DateType()),
        T.StructField("license_utilization", T.DoubleType()),
        T.StructField("company_size", T.StringType()),
        T.StructField("account_manager", T.StringType()),
        T.StructField("contract_value", T.DoubleType()),
    ]
)

SECURITY_EVENTS = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("source_ip_address", T.StringType()),
        T.StructField("destination_ip_address", T.StringType()),
        T.StructField("source_port", T.IntegerType()),
        T.StructField("destination_port", T.IntegerType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("attack_type", T.StringType()),
        T.StructField("attack_signature", T.StringType()),
        T.StructField("severity_level", T.StringType()),
        T.StructField("action_taken", T.StringType()),
        T.StructField("malware_indicators", T.StringType()),
        T.StructField("anomaly_scores", T.DoubleType()),
        T.StructField("alerts_warnings", T.StringType()),
        T.StructField("log_source", T.StringType()),
        T.StructField("network_segment", T.StringType()),
        T.StructField("geo_location_data", T.StringType()),
    ]
)

INCIDENTS = T.StructType(
    [
        T.StructField("incident_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("incident_type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("sla_minutes", T.IntegerType()),
        T.StructField("worked_within_sla", T.BooleanType()),
        T.StructField("detection_time", T.TimestampNTZType()),
        T.StructField("resolution_time", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("false_positive", T.BooleanType()),
        T.StructField("mean_time_to_detect_minutes", T.DoubleType()),
        T.StructField("mean_time_to_respond_minutes", T.DoubleType()),
    ]
)

TICKETS = T.StructType(
    [
        T.StructField("ticket_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("ticket_type", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_date", T.DateType()),
        T.StructField("resolved_date", T.TimestampNTZType()),
        T.StructField("resolution_time_hours", T.DoubleType()),
        T.StructField("escalated", T.BooleanType()),
        T.StructField("satisfaction_score", T.DoubleType()),
        T.StructField("related_incident_id", T.StringType()),
    ]
)

USAGE_DAILY = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("usage_date", T.DateType()),
        T.StructField("daily_active_users", T.IntegerType()),
        T.StructField("feature_adoption_rate", T.DoubleType()),
        T.StructField("license_utilization", T.DoubleType()),
    ]
)

PRODUCT_USAGE = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("login_frequency", T.IntegerType()),
        T.StructField("feature_adoption_score", T.DoubleType()),
        T.StructField("data_volume_gb", T.IntegerType()),
        T.StructField("last_login_date", T.DateType()),
        T.StructField("license_utilization_pct", T.DoubleType()),
    ]
)

FEEDBACK = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("nps_score", T.IntegerType()),
        T.StructField("satisfaction_score", T.IntegerType()),
        T.StructField("likelihood_to_renew", T.StringType()),
        T.StructField("feedback_date", T.DateType()),
        T.StructField("product_satisfaction", T.DoubleType()),
        T.StructField("support_satisfaction", T.DoubleType()),
    ]
)

CONTRACT_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_details", T.StringType()),
        T.StructField("impact_on_health", T.StringType()),
        T.StructField("revenue_impact", T.IntegerType()),
    ]
)

TICKET_PAYLOADS = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

RAW_TABLES = {
    "accounts": ACCOUNTS,
    "security_events": SECURITY_EVENTS,
    "incidents": INCIDENTS,
    "tickets": TICKETS,
    "usage_daily": USAGE_DAILY,
    "product_usage": PRODUCT_USAGE,
    "feedback": FEEDBACK,
    "contract_events": CONTRACT_EVENTS,
    "ticket_payloads": TICKET_PAYLOADS,
}
