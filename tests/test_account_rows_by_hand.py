"""Account operators on rows worked out by hand, on both sides of each threshold."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from riskweave.operators import  reports, staging

AS_OF = datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    """Accounts a-f with surveys, tickets and events at and beyond the limits of the reasons."""
    account = lambda name, risk, mrr: (name, risk, None if mrr is None else Decimal(mrr))
    accounts = [account("a", "high", 10), account("b", "high", None), account("c", "low", 5), account("d", "High", 7)]
    accounts += [account("e", "high", 1), account("f", None, 2)]
    tickets = ["a"] * 11 + ["b"] * 10 + ["c"] * 2 + ["x", None]
    events = ["a"] * 5 + ["b"] * 6 + ["f"] * 3 + ["x", None]
    day = lambda d: date(2025, 5, d)
    surveys = [("a", day(1), 2, "Low"), ("a", day(2), 6, "High"), ("b", day(1), 5, "Medium"), ("c", day(1), 3, None)]
    surveys += [("d", day(1), 9, "High"), ("f", day(1), 5, "Low"), ("x", day(1), 1, "Low")]
    return (
        spark.createDataFrame(accounts, "customer_id string, risk_score string, monthly_recurring_revenue decimal(10,2)"),
        spark.createDataFrame([(c, 2.0) for c in tickets], "customer_id string, resolution_time_hours double"),
        spark.createDataFrame([(c,) for c in events], "customer_id string"),
        spark.createDataFrame(
            surveys, "customer_id string, feedback_date date, nps_score int, likelihood_to_renew string"
        ),
    )


def test_high_risk_factors(tables):
    expected = [
        ("a", Decimal("10.00"), ["High support volume"]),
        ("b", None, ["Multiple security incidents", "Low satisfaction"]),
        ("e", Decimal("1.00"), []),
    ]
    assert [tuple(row) for row in reports.high_risk_factors(*tables).collect()] == expected
    assert [tuple(row) for row in reports.high_risk_factors(*tables, k=2).collect()] == expected[:2]


def test_low_satisfaction_customers(tables):
    expected = [("e", 0, None, 0, 0), ("c", 3, None, 2, 0), ("b", 5, "Medium", 10, 6), ("f", 5, "Low", 0, 3)]
    assert [tuple(row) for row in reports.low_satisfaction_customers(*tables).collect()] == expected
    assert [tuple(row) for row in reports.low_satisfaction_customers(*tables, k=3).collect()] == expected[:3]


def test_customer_and_portfolio_profile(spark, tables):
    accounts, tickets, log, feedback = tables
    cases = spark.createDataFrame(
        [("a", 3.0, True), ("a", 5.0, False), ("a", None, None), ("c", None, None), ("x", 9.0, True)],
        "customer_id string, resolution_hours double, worked_within_sla boolean",
    )
    scores = spark.createDataFrame([("a", 80.0), ("b", 40.0)], "customer_id string, customer_health_score double")
    profile = reports.customer_profile(accounts, tickets, log, cases, feedback, scores)
    rows = {row.customer_id: tuple(row)[1:] for row in profile.collect()}
    assert rows["a"] == ("high", Decimal("10.00"), 6, "High", 5, 11, 80.0, 2.0, 4.0, 50.0)
    assert rows["c"] == ("low", Decimal("5.00"), 3, None, 0, 2, None, 2.0, None, None)
    assert rows["e"] == ("high", Decimal("1.00"), None, None, 0, 0, None, None, None, None)
    assert len(rows) == 6
    whole = reports.portfolio_profile(profile, tickets, cases).first().asDict()
    assert whole == pytest.approx({
        "sentiment": 28 / 5, "incident_volume": 14 / 6, "health_score": 60.0, "ticket_resolution_time": 2.0,
        "backlog": 23 / 6, "incident_resolution_hours": 17 / 3, "sla_adherence_pct": 200 / 3,
    })


def test_enriched_tickets_and_feedback(spark):
    tickets = spark.createDataFrame(
        [(date(2025, 3, 1), datetime(2025, 3, 2, 12)), (date(2025, 3, 1), datetime(2025, 2, 28)), (date(2025, 3, 1), None)],
        "created_date date, resolved_date timestamp_ntz",
    )
    got = staging.enrich_tickets(tickets).select("is_resolved", "days_to_resolve").collect()
    assert sorted(map(tuple, got), key=str) == [(False, None), (True, -1.0), (True, 1.5)]
    feedback = spark.createDataFrame(
        [(4.0, 3.0, "High"), (1.0, None, "Medium"), (2.0, 2.0, "Low"), (5.0, 4.0, "high"), (1.0, 1.0, None)],
        "product_satisfaction double, support_satisfaction double, likelihood_to_renew string",
    )
    got = staging.enrich_feedback(feedback).select("composite_satisfaction", "renewal_risk").collect()
    assert [tuple(row) for row in got] == [
        (3.5, "Low Risk"), (None, "Medium Risk"), (2.0, "High Risk"), (4.5, None), (1.0, None)
    ]


def test_tickets_from_incidents(spark):
    found = datetime(2025, 4, 5, 23, 59)
    cases = spark.createDataFrame(
        [("I1", "a", "Critical", "Open", found), ("I1", "a", "Critical", "Open", found), ("I2", "b", "High", None, None),
         ("I3", "c", "Medium", "Open", found), ("I4", "d", None, "Open", found)],
        "incident_id string, customer_id string, severity string, status string, detection_time timestamp_ntz",
    )
    known = spark.createDataFrame(
        [("T1", "a", "Customer Generated", "Low", "Login", "Open", date(2025, 1, 1), None, 2.0, False, 4.0, None)],
        "ticket_id string, customer_id string, ticket_type string, priority string, category string, status string,"
        " created_date date, resolved_date timestamp_ntz, resolution_time_hours double, escalated boolean,"
        " satisfaction_score double, related_incident_id string",
    )
    got = staging.tickets_from_incidents(cases, known).select(
        "ticket_id", "customer_id", "priority", "created_date", "escalated", "related_incident_id"
    )
    assert sorted(map(tuple, got.collect())) == [
        ("T1", "a", "Low", date(2025, 1, 1), False, None),
        ("TKT_I1", "a", "Critical", date(2025, 4, 5), True, "I1"),
        ("TKT_I2", "b", "High", None, False, "I2"),
    ]
