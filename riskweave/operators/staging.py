"""Staging: rename, type and enrich the raw tables.

Each function is a single projection (plus, for the ticket feed, a union), so
Catalyst fuses it into whatever reads the result and pushes filters and column
pruning down to the file scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions import classify as C
from riskweave.functions.exprs import days_between, hours_between, null_text, round_half

# Columns of the staged security log, in output order.
INCIDENT_LOG_COLUMNS = [
    "incident_id",
    "customer_id",
    "incident_timestamp",
    "source_ip",
    "dest_ip",
    "source_port",
    "dest_port",
    "protocol",
    "attack_type",
    "severity_level",
    "action_taken",
    "malware_indicators",
    "anomaly_score",
    "alerts_warnings",
    "log_source",
    "network_segment",
    "geo_location",
    "severity_score",
    "response_category",
    "has_malware_indicators",
    "alert_triggered",
    "ip_classification",
    "geo_risk_level",
    "port_category",
    "attack_sophistication",
]

# Raw column -> staged column, in source order.  Text columns are cleaned of
# empty and "NULL" placeholders.
_LOG_RENAMES = [
    ("incident_id", "incident_id", False),
    ("customer_id", "customer_id", True),
    ("event_timestamp", "incident_timestamp", False),
    ("source_ip_address", "source_ip", True),
    ("destination_ip_address", "dest_ip", True),
    ("source_port", "source_port", False),
    ("destination_port", "dest_port", False),
    ("protocol", "protocol", True),
    ("attack_type", "attack_type", True),
    ("severity_level", "severity_level", True),
    ("action_taken", "action_taken", True),
    ("malware_indicators", "malware_indicators", True),
    ("anomaly_scores", "anomaly_score", False),
    ("alerts_warnings", "alerts_warnings", True),
    ("log_source", "log_source", True),
    ("network_segment", "network_segment", True),
    ("geo_location_data", "geo_location", True),
]


def stage_customers(accounts: DataFrame) -> DataFrame:
    """Typed customer view: ``company_name`` becomes ``customer_name``, revenue ``mrr``.

    Values pass through untouched; a source without one of the optional columns
    yields a typed NULL column instead of failing.
    """
    present = set(accounts.columns)

    def opt(name: str, dtype: str) -> Column:
        return F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)

    name_col = "company_name" if "company_name" in present else "customer_name"
    return accounts.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        opt(name_col, "string").alias("customer_name"),
        opt("industry", "string").alias("industry"),
        opt("company_size", "string").alias("company_size"),
        opt("contract_start_date", "date").alias("contract_start_date"),
        opt("contract_end_date", "date").alias("contract_end_date"),
        opt("monthly_recurring_revenue", "decimal(10,2)").alias("mrr"),
        opt("account_manager", "string").alias("account_manager"),
    )


def incident_log_columns(raw: DataFrame) -> list[Column]:
    """Expressions of the staged security log over the raw log's columns."""
    base = {}
    for source, target, is_text in _LOG_RENAMES:
        base[target] = null_text(source) if is_text else F.col(source)
    signature = null_text("attack_signature")
    derived = {
        "severity_score": C.severity_score(base["severity_level"]),
        "response_category": C.response_category(base["action_taken"]),
        "has_malware_indicators": C.has_malware_indicators(base["malware_indicators"]),
        "alert_triggered": C.alert_triggered(base["alerts_warnings"]),
        "ip_classification": C.ip_classification(base["source_ip"]),
        "geo_risk_level": C.geo_risk_level(base["geo_location"]),
        "port_category": C.port_category(base["dest_port"]),
        "attack_sophistication": C.attack_sophistication(signature, base["malware_indicators"]),
    }
    exprs = {**base, **derived}
    return [exprs[name].alias(name) for name in INCIDENT_LOG_COLUMNS]


def stage_incident_log(raw: DataFrame) -> DataFrame:
    """Rename and type the raw security log and derive its classifications.

    One row per input row; exported copies are kept.  Text values are only
    cleaned of empty/"NULL" placeholders, never trimmed or re-cased, so the
    exact-match rules see the data as it was logged.
    """
    return raw.select(*incident_log_columns(raw))


def stage_incident_slim(raw: DataFrame) -> DataFrame:
    """Six-column view of the raw log used by the anomaly risk table."""
    return raw.select(
        F.col("customer_id"),
        F.col("attack_type").alias("incident_type"),
        F.col("severity_level").alias("severity"),
        F.col("event_timestamp").alias("detection_time"),
        F.col("malware_indicators"),
        round_half("anomaly_scores", 3).cast("decimal(18,3)").alias("anomaly_score"),
    )


def stage_incident_cases(incidents: DataFrame) -> DataFrame:
    """Typed incident cases: normalised severity and fractional resolution hours."""
    cols = []
    for name in incidents.columns:
        if name == "severity":
            cols.append(C.normalise_case("severity").alias("severity"))
        else:
            cols.append(F.col(name))
    cols.append(hours_between("detection_time", "resolution_time").alias("resolution_hours"))
    return incidents.select(*cols)


def enrich_incident_cases(cases: DataFrame) -> DataFrame:
    """Add ``is_resolved``, ``total_response_time`` and a numeric severity (NULL if unknown)."""
    return cases.select(
        "*",
        F.col("resolution_time").isNotNull().alias("is_resolved"),
        (F.col("mean_time_to_detect_minutes") + F.col("mean_time_to_respond_minutes")).alias(
            "total_response_time"
        ),
        C.severity_score("severity", unknown=None).alias("severity_score"),
    )


def enrich_tickets(tickets: DataFrame) -> DataFrame:
    """Add ``is_resolved`` and fractional ``days_to_resolve`` from the created day's midnight."""
    created = F.col("created_date").cast("timestamp_ntz")
    return tickets.select(
        "*",
        F.col("resolved_date").isNotNull().alias("is_resolved"),
        days_between(created, F.col("resolved_date")).alias("days_to_resolve"),
    )


def enrich_feedback(feedback: DataFrame) -> DataFrame:
    """Add composite satisfaction and the renewal risk implied by renewal likelihood."""
    renew = F.col("likelihood_to_renew")
    return feedback.select(
        "*",
        ((F.col("product_satisfaction") + F.col("support_satisfaction")) / F.lit(2.0)).alias(
            "composite_satisfaction"
        ),
        F.when(renew == "High", "Low Risk")
        .when(renew == "Medium", "Medium Risk")
        .when(renew == "Low", "High Risk")
        .alias("renewal_risk"),
    )


def tickets_from_incidents(cases: DataFrame, tickets: DataFrame) -> DataFrame:
    """Append one ``Incident Generated`` ticket per high or critical incident case.

    Exact repeated case rows collapse to one ticket (a distinct on the case
    columns the ticket uses, which Spark pre-aggregates before the shuffle).
    """
    derived = (
        cases.filter(F.col("severity").isin("High", "Critical"))
        .select("incident_id", "customer_id", "severity", "status", "detection_time")
        .dropDuplicates(["incident_id"])
        .select(
            F.concat(F.lit("TKT_"), F.col("incident_id")).alias("ticket_id"),
            F.col("customer_id"),
            F.lit("Incident Generated").alias("ticket_type"),
            F.col("severity").alias("priority"),
            F.lit(None).cast("string").alias("category"),
            F.col("status"),
            F.to_date("detection_time").alias("created_date"),
            F.lit(None).cast("timestamp_ntz").alias("resolved_date"),
            F.lit(None).cast("double").alias("resolution_time_hours"),
            (F.col("severity") == "Critical").alias("escalated"),
            F.lit(None).cast("double").alias("satisfaction_score"),
            F.col("incident_id").alias("related_incident_id"),
        )
    )
    return tickets.select(*derived.columns).unionByName(derived)
