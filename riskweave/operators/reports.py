"""Dashboard and console figures as DataFrames.

One-row summaries are global aggregations (each partial per task, then a single
final row) cross-joined together; only one-row sides are ever broadcast.
Top-k reports rank after aggregating, and collect nested values only for the
k chosen keys or over already-aggregated rows, so no list grows with the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.exprs import count_if, first_match, round_half, safe_div, weekday0
from riskweave.operators.health import latest_per_customer

KEY = "customer_id"


def _share(part: str | Column, whole: str | Column) -> Column:
    return safe_div(F.lit(100.0) * (F.col(part) if isinstance(part, str) else part), whole)


def _one_row(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.crossJoin(F.broadcast(f))
    return out


def _unfold(df: DataFrame, label: str, value: str, rows: list[tuple[str, Column]]) -> DataFrame:
    """Turn one aggregated row into one row per (label, value) pair."""
    return df.select(
        F.inline(F.array(*[F.struct(F.lit(name).alias(label), v.cast("bigint").alias(value)) for name, v in rows]))
    )


def _count_map(pairs: Column) -> Column:
    """Map from a list of (key, count) structs, keys sorted so the result is stable."""
    return F.map_from_entries(F.array_sort(pairs))


# --- portfolio summaries ---------------------------------------------------


def operations_summary(accounts: DataFrame, tickets: DataFrame, cases: DataFrame, feedback: DataFrame) -> DataFrame:
    """Console operations summary over accounts, tickets, staged cases and surveys.

    ``avg_resolution_hours`` divides the summed hours of Resolved tickets by
    all Resolved tickets, blanks included.
    """
    resolved = F.col("status") == "Resolved"
    a = accounts.agg(
        F.count(F.lit(1)).alias("total_customers"),
        count_if(F.col("risk_score") == "high").alias("high_risk_customers"),
        F.sum("monthly_recurring_revenue").cast("decimal(20,2)").alias("total_mrr"),
    )
    t = tickets.agg(
        F.count(F.lit(1)).alias("total_tickets"),
        count_if(resolved).alias("resolved_tickets"),
        F.sum(F.when(resolved, F.col("resolution_time_hours"))).alias("_resolved_hours"),
        count_if(F.col("escalated")).alias("escalated_tickets"),
    )
    c = cases.agg(
        F.count(F.lit(1)).alias("total_incidents"),
        count_if(F.col("severity") == "Critical").alias("critical_incidents"),
        count_if(F.col("false_positive")).alias("false_positives"),
    )
    f = feedback.agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg("nps_score").alias("avg_nps"),
        count_if(F.col("likelihood_to_renew") == "High").alias("high_renewal"),
    )
    return _one_row(a, t, c, f).select(
        "total_customers",
        "high_risk_customers",
        _share("high_risk_customers", "total_customers").alias("high_risk_pct"),
        "total_mrr",
        "total_tickets",
        "resolved_tickets",
        _share("resolved_tickets", "total_tickets").alias("resolved_pct"),
        F.when(F.col("resolved_tickets") > 0,
               F.coalesce(F.col("_resolved_hours"), F.lit(0.0)) / F.col("resolved_tickets")).alias(
            "avg_resolution_hours"),
        "escalated_tickets",
        _share("escalated_tickets", "total_tickets").alias("escalated_pct"),
        "total_incidents",
        "critical_incidents",
        _share("critical_incidents", "total_incidents").alias("critical_pct"),
        "false_positives",
        _share("false_positives", "total_incidents").alias("false_positive_pct"),
        "responses",
        "avg_nps",
        "high_renewal",
        _share("high_renewal", "responses").alias("high_renewal_pct"),
        (F.col("responses") - F.col("high_renewal")).alias("other_renewals"),
    )


def portfolio_overview(accounts: DataFrame, tickets: DataFrame, cases: DataFrame, feedback: DataFrame) -> DataFrame:
    """Eleven portfolio totals of the web overview; empty means are 0."""
    a = accounts.agg(
        F.count(F.lit(1)).alias("total_customers"),
        count_if(F.col("risk_score") == "high").alias("high_risk_customers"),
        F.sum("monthly_recurring_revenue").cast("decimal(20,2)").alias("total_mrr"),
    )
    t = tickets.agg(
        count_if(F.col("status") == "Resolved").alias("resolved_tickets"),
        F.count(F.lit(1)).alias("total_tickets"),
        F.coalesce(F.avg("resolution_time_hours"), F.lit(0.0)).alias("avg_resolution_time"),
        count_if(F.col("escalated")).alias("escalated_tickets"),
    )
    c = cases.agg(
        count_if(F.col("severity") == "Critical").alias("critical_incidents"),
        F.count(F.lit(1)).alias("total_incidents"),
    )
    f = feedback.agg(
        F.coalesce(F.avg("nps_score"), F.lit(0.0)).alias("avg_nps"),
        count_if(F.col("likelihood_to_renew") == "High").alias("high_renewal"),
    )
    return _one_row(a, t, c, f)


def executive_summary(
    scores: DataFrame, tickets: DataFrame, cases: DataFrame, usage: DataFrame
) -> DataFrame:
    """One-row executive summary: health, revenue at risk, support, security ops and usage.

    ``scores`` are health-score rows; ``cases`` and ``usage`` are the raw
    incident-case and product-usage rows.  Values are unrounded.  Without an account at
    risk, or without revenue of those, the revenue at risk is 0.
    """
    cat = F.col("health_category")
    mrr = F.col("monthly_recurring_revenue").cast("double")
    s = scores.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.avg("customer_health_score").alias("avg_health_score"),
        count_if(cat == "At Risk").alias("at_risk_customers"),
        count_if(cat == "Champion").alias("champion_customers"),
        F.coalesce(F.sum(F.when(cat == "At Risk", mrr)), F.lit(0.0)).alias("revenue_at_risk"),
        F.sum(mrr).alias("_total_mrr"),
    )
    t = tickets.agg(
        F.avg("resolution_time_hours").alias("avg_resolution_time"),
        _share(count_if(F.col("escalated")), F.count(F.lit(1))).alias("escalation_rate_pct"),
        F.avg("satisfaction_score").alias("avg_satisfaction"),
    )
    c = cases.agg(
        F.avg("mean_time_to_detect_minutes").alias("avg_detection_time"),
        F.avg("mean_time_to_respond_minutes").alias("avg_response_time"),
        _share(count_if(F.col("false_positive")), F.count(F.lit(1))).alias("false_positive_rate_pct"),
    )
    u = usage.agg(
        F.avg("feature_adoption_score").alias("avg_feature_adoption"),
        F.avg("license_utilization_pct").alias("avg_license_utilization"),
    )
    return _one_row(s, t, c, u).select(
        "total_customers",
        "avg_health_score",
        "at_risk_customers",
        "champion_customers",
        _share("at_risk_customers", "total_customers").alias("at_risk_pct"),
        _share("champion_customers", "total_customers").alias("champion_pct"),
        "revenue_at_risk",
        _share("revenue_at_risk", "_total_mrr").alias("revenue_at_risk_pct"),
        "avg_resolution_time",
        "escalation_rate_pct",
        "avg_satisfaction",
        "avg_detection_time",
        "avg_response_time",
        "false_positive_rate_pct",
        "avg_feature_adoption",
        "avg_license_utilization",
    )


# --- security views of the web dashboard ----------------------------------


def security_posture(log: DataFrame) -> DataFrame:
    """Totals, prevention/alert/critical rates (0 for an empty log) and a posture label."""
    sev = F.col("severity_level")
    k = log.agg(
        F.count(F.lit(1)).alias("total_incidents"),
        count_if(sev == "Critical").alias("critical_incidents"),
        count_if(sev == "High").alias("high_incidents"),
        count_if(F.col("action_taken") == "Blocked").alias("_blocked"),
        count_if(F.col("alert_triggered")).alias("_alerted"),
    )

    def rate(part):
        return F.coalesce(round_half(_share(part, "total_incidents"), 2), F.lit(0.0))

    return k.select(
        "total_incidents",
        "critical_incidents",
        "high_incidents",
        rate("_blocked").alias("prevention_rate"),
        rate("_alerted").alias("alert_coverage"),
        rate("critical_incidents").alias("critical_rate"),
        first_match(
            (F.col("critical_incidents") > 0, "Critical"), (F.col("high_incidents") > 5, "High"), otherwise="Good"
        ).alias("security_posture"),
    )


def top_threat_ips(log: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest source addresses with reach, first-seen attack order and severity counts.

    Ranking needs only per-address counts; the ordered type list and severity
    map are then built for the k chosen addresses only, from per-(address,
    value) aggregates, so a scanner with millions of events never becomes a list.
    """
    events = log.filter(F.col("source_ip").isNotNull())
    counts = events.groupBy("source_ip").agg(
        F.count(F.lit(1)).alias("incidents"), F.countDistinct("customer_id").cast("bigint").alias("customers")
    )
    top = counts.orderBy(F.col("incidents").desc(), F.col("source_ip").asc()).limit(k)
    chosen = events.join(F.broadcast(top.select("source_ip")), "source_ip", "left_semi")
    seen = F.struct(
        F.col("incident_timestamp").isNull().alias("no_ts"),
        F.col("incident_timestamp").alias("ts"),
        F.col("incident_id").alias("id"),
    )
    # One pass over the chosen addresses' events: each event counts once under its
    # attack type (with its first-seen position) and once under its severity.
    per_value = (
        chosen.select(
            "source_ip",
            F.inline(F.array(
                F.struct(F.lit("a").alias("kind"), F.col("attack_type").alias("value"), seen.alias("seen")),
                F.struct(F.lit("s").alias("kind"), F.col("severity_level").alias("value"), seen.alias("seen")),
            )),
        )
        .filter(F.col("value").isNotNull())
        .groupBy("source_ip", "kind", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.min("seen").alias("seen"))
    )
    details = per_value.groupBy("source_ip").agg(
        F.array_sort(F.collect_list(F.when(F.col("kind") == "a", F.struct("seen", "value")))).alias("_order"),
        _count_map(F.collect_list(F.when(F.col("kind") == "s", F.struct("value", "n")))).alias("severity_counts"),
    ).select("source_ip", F.transform("_order", lambda x: x["value"]).alias("attack_types"), "severity_counts")
    rank = F.row_number().over(Window.orderBy(F.col("incidents").desc(), F.col("source_ip").asc()))
    out = top.join(details, "source_ip", "left")
    types = F.coalesce(F.col("attack_types"), F.array().cast("array<string>"))
    return out.select(
        rank.cast("int").alias("rank"),
        "source_ip",
        "incidents",
        "customers",
        types.alias("attack_types"),
        F.try_element_at(types, F.lit(1)).alias("primary_attack_type"),
        F.coalesce(F.col("severity_counts"), F.create_map().cast("map<string,bigint>")).alias("severity_counts"),
        first_match(
            (F.col("customers") >= 3, "High Risk"), (F.col("incidents") >= 5, "Suspicious"), otherwise="Low Risk"
        ).alias("threat_level"),
    )


def attack_histograms(log: DataFrame) -> DataFrame:
    """Event counts by attack type, severity, hour (24 slots) and weekday (7 slots).

    Each event is expanded into its four (dimension, bucket) pairs and counted
    in one aggregation; empty hour and weekday slots are filled with 0 from
    the aggregated counts.
    """
    ts = F.col("incident_timestamp")
    pairs = F.array(
        F.struct(F.lit("type").alias("dimension"), F.col("attack_type").alias("bucket")),
        F.struct(F.lit("severity").alias("dimension"), F.col("severity_level").alias("bucket")),
        F.struct(F.lit("hour").alias("dimension"), F.hour(ts).cast("string").alias("bucket")),
        F.struct(F.lit("weekday").alias("dimension"), weekday0(ts).cast("string").alias("bucket")),
    )
    counted = (
        log.select(F.inline(pairs))
        .filter(~(F.col("dimension").isin("hour", "weekday") & F.col("bucket").isNull()))
        .groupBy("dimension", "bucket")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    categorical = counted.filter(F.col("dimension").isin("type", "severity"))
    slots = counted.filter(F.col("dimension").isin("hour", "weekday")).agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.concat_ws(":", "dimension", "bucket"), F.col("incidents")))
        ).alias("m")
    )
    filled = slots.select(
        F.inline(
            F.concat(
                F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.struct(
                    F.lit("hour").alias("dimension"), h.cast("string").alias("bucket"),
                    F.coalesce(F.col("m")[F.concat(F.lit("hour:"), h.cast("string"))], F.lit(0).cast("bigint"))
                    .alias("incidents"))),
                F.transform(F.sequence(F.lit(0), F.lit(6)), lambda d: F.struct(
                    F.lit("weekday").alias("dimension"), d.cast("string").alias("bucket"),
                    F.coalesce(F.col("m")[F.concat(F.lit("weekday:"), d.cast("string"))], F.lit(0).cast("bigint"))
                    .alias("incidents"))),
            )
        )
    )
    return categorical.unionByName(filled)


def segment_overview(log: DataFrame) -> DataFrame:
    """Per segment: events, true distinct customers, attack and severity count maps, label."""
    events = log.filter(F.col("network_segment").isNotNull())
    totals = events.groupBy("network_segment").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.countDistinct("customer_id").cast("bigint").alias("customers"),
        count_if(F.col("severity_level") == "Critical").alias("_critical"),
    )
    mix = (
        events.select(
            "network_segment",
            F.inline(F.array(
                F.struct(F.lit("a").alias("kind"), F.col("attack_type").alias("value")),
                F.struct(F.lit("s").alias("kind"), F.col("severity_level").alias("value")),
            )),
        )
        .filter(F.col("value").isNotNull())
        .groupBy("network_segment", "kind", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("network_segment")
        .agg(
            _count_map(F.collect_list(F.when(F.col("kind") == "a", F.struct("value", "n")))).alias("attack_type_counts"),
            _count_map(F.collect_list(F.when(F.col("kind") == "s", F.struct("value", "n")))).alias("severity_counts"),
        )
    )
    empty = F.create_map().cast("map<string,bigint>")
    return totals.join(mix, "network_segment", "left").select(
        "network_segment",
        "incidents",
        "customers",
        F.coalesce("attack_type_counts", empty).alias("attack_type_counts"),
        F.coalesce("severity_counts", empty).alias("severity_counts"),
        first_match((F.col("_critical") > 0, "Critical"), (F.col("incidents") > 10, "High"),
                    otherwise="Medium").alias("risk_level"),
    )


def top_attacked_customers(log: DataFrame, k: int = 5) -> DataFrame:
    """The k customers with the most critical events, then the most events."""
    per_type = (
        log.filter(F.col(KEY).isNotNull())
        .groupBy(KEY, "attack_type")
        .agg(F.count(F.lit(1)).alias("n"), count_if(F.col("severity_level") == "Critical").alias("c"))
    )
    per_customer = per_type.groupBy(KEY).agg(
        F.sum("n").cast("bigint").alias("total"),
        F.sum("c").cast("bigint").alias("critical"),
        _count_map(F.collect_list(F.when(F.col("attack_type").isNotNull(), F.struct("attack_type", "n")))).alias(
            "type_counts"
        ),
    )
    return per_customer.orderBy(F.col("critical").desc(), F.col("total").desc(), F.col(KEY).asc()).limit(k)


# --- ticket views ----------------------------------------------------------


def resolution_drivers(tickets: DataFrame, k: int = 5) -> DataFrame:
    """Ticket categories with the longest mean resolution time (1 place; 0 without hours)."""
    g = tickets.groupBy(F.coalesce(F.col("category"), F.lit("General")).alias("category")).agg(
        F.count("resolution_time_hours").alias("count"),
        F.avg("resolution_time_hours").alias("_mean"),
    )
    g = g.select("category", F.coalesce(round_half("_mean", 1), F.lit(0.0)).alias("avg_time"), "count")
    return g.orderBy(F.col("avg_time").desc(), F.col("category").asc()).limit(k)


def ticket_status_breakdown(tickets: DataFrame) -> DataFrame:
    """Resolved, Escalated and Pending (all minus Resolved); the buckets overlap."""
    k = tickets.agg(
        F.count(F.lit(1)).alias("total"),
        count_if(F.col("status") == "Resolved").alias("resolved"),
        count_if(F.col("escalated")).alias("escalated"),
    )
    return _unfold(k, "bucket", "tickets", [
        ("Resolved", F.col("resolved")),
        ("Escalated", F.col("escalated")),
        ("Pending", F.col("total") - F.col("resolved")),
    ])


def risk_distribution(accounts: DataFrame) -> DataFrame:
    """Accounts per account-risk tier; only the exact lower-case labels count."""
    r = F.col("risk_score")
    k = accounts.agg(
        count_if(r == "high").alias("h"), count_if(r == "medium").alias("m"), count_if(r == "low").alias("l")
    )
    return _unfold(k, "risk_level", "customers", [
        ("High Risk", F.col("h")), ("Medium Risk", F.col("m")), ("Low Risk", F.col("l"))
    ])


# --- customer profile and the views built on it ---------------------------


def customer_profile(
    accounts: DataFrame, tickets: DataFrame, log: DataFrame, cases: DataFrame, feedback: DataFrame, scores: DataFrame
) -> DataFrame:
    """Per-account profile behind the web page.

    ``log`` is the staged security log, ``cases`` the staged incident cases and
    ``scores`` the health-score rows.  Means and shares without values are NULL.
    """
    survey = latest_per_customer(
        feedback, ["feedback_date", "nps_score", "likelihood_to_renew"], ["nps_score", "likelihood_to_renew"]
    )
    events = log.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("security_incidents_count"))
    t = tickets.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("support_tickets_count"), F.avg("resolution_time_hours").alias("avg_ticket_hours")
    )
    c = cases.groupBy(KEY).agg(
        F.avg("resolution_hours").alias("incident_resolution_hours"),
        _share(count_if(F.col("worked_within_sla")), F.count("worked_within_sla")).alias("sla_adherence_pct"),
    )
    h = scores.select(KEY, F.col("customer_health_score").alias("health_score"))
    j = (
        accounts.select(KEY, "risk_score", F.col("monthly_recurring_revenue").alias("mrr"))
        .join(survey, KEY, "left")
        .join(events, KEY, "left")
        .join(t, KEY, "left")
        .join(h, KEY, "left")
        .join(c, KEY, "left")
    )
    return j.select(
        KEY,
        "risk_score",
        F.col("mrr").cast("decimal(10,2)"),
        F.col("nps_score").cast("int"),
        "likelihood_to_renew",
        F.coalesce("security_incidents_count", F.lit(0)).cast("bigint").alias("security_incidents_count"),
        F.coalesce("support_tickets_count", F.lit(0)).cast("bigint").alias("support_tickets_count"),
        "health_score",
        "avg_ticket_hours",
        "incident_resolution_hours",
        "sla_adherence_pct",
    )


def portfolio_profile(profile: DataFrame, tickets: DataFrame, cases: DataFrame) -> DataFrame:
    """The profile metrics for the whole portfolio; ticket and case hours average over rows."""
    p = profile.agg(
        F.avg("nps_score").alias("sentiment"),
        F.avg("security_incidents_count").alias("incident_volume"),
        F.avg("health_score").alias("health_score"),
        F.avg("support_tickets_count").alias("backlog"),
    )
    t = tickets.agg(F.avg("resolution_time_hours").alias("ticket_resolution_time"))
    c = cases.agg(
        F.avg("resolution_hours").alias("incident_resolution_hours"),
        _share(count_if(F.col("worked_within_sla")), F.count("worked_within_sla")).alias("sla_adherence_pct"),
    )
    return _one_row(p, t, c).select(
        "sentiment", "incident_volume", "health_score", "ticket_resolution_time", "backlog",
        "incident_resolution_hours", "sla_adherence_pct",
    )


def _with_volumes(chosen: DataFrame, tickets: DataFrame, log: DataFrame) -> DataFrame:
    """``chosen``, a few accounts, with their numbers of tickets and security events.

    Rows of other accounts are dropped while the tables are read.
    """
    few = F.broadcast(chosen.select(KEY))
    count = lambda df, name: df.join(few, KEY, "left_semi").groupBy(KEY).agg(F.count(F.lit(1)).alias(name))
    volumes = chosen.join(count(tickets, "tickets"), KEY, "left").join(count(log, "events"), KEY, "left")
    return volumes.fillna(0, ["tickets", "events"])


def _latest_survey(feedback: DataFrame) -> DataFrame:
    columns = ["nps_score", "likelihood_to_renew"]
    return latest_per_customer(feedback, ["feedback_date", *columns], columns)


def high_risk_factors(
    accounts: DataFrame, tickets: DataFrame, log: DataFrame, feedback: DataFrame, k: int = 5
) -> DataFrame:
    """First k high-risk accounts (by id) with revenue and the reasons they are risky."""
    chosen = (
        accounts.filter(F.col("risk_score") == "high")
        .select(KEY, F.col("monthly_recurring_revenue").cast("decimal(10,2)").alias("mrr"))
        .orderBy(KEY)
        .limit(k)
    )
    surveys = _latest_survey(feedback.join(F.broadcast(chosen.select(KEY)), KEY, "left_semi"))
    reasons = F.array_compact(F.array(
        F.when(F.col("tickets") > 10, F.lit("High support volume")),
        F.when(F.col("events") > 5, F.lit("Multiple security incidents")),
        F.when(F.col("nps_score") < 6, F.lit("Low satisfaction")),
    ))
    return (
        _with_volumes(chosen, tickets, log)
        .join(surveys, KEY, "left")
        .select(KEY, "mrr", reasons.alias("risk_factors"))
        .orderBy(KEY)
    )


def low_satisfaction_customers(
    accounts: DataFrame, tickets: DataFrame, log: DataFrame, feedback: DataFrame, k: int = 5
) -> DataFrame:
    """The k accounts with the lowest NPS at or below 5 (missing NPS counts as 0)."""
    order = ["nps", KEY]
    chosen = (
        accounts.select(KEY)
        .join(_latest_survey(feedback), KEY, "left")
        .select(KEY, F.coalesce("nps_score", F.lit(0)).cast("int").alias("nps"), "likelihood_to_renew")
        .filter(F.col("nps") <= 5)
        .orderBy(order)
        .limit(k)
    )
    return _with_volumes(chosen, tickets, log).orderBy(order).select(
        KEY,
        "nps",
        F.col("likelihood_to_renew").alias("renewal_likelihood"),
        F.col("tickets").alias("support_tickets"),
        F.col("events").alias("security_incidents"),
    )
