"""Campaigns, surges, evidence, alert episodes, contract months and cleaning, on rows worked out by hand."""

from datetime import date, datetime

from riskweave.operators import cleaning, contracts, episodes

LOG = (
    "incident_id long, customer_id string, source_ip string, incident_timestamp timestamp_ntz,"
    " attack_type string, severity_level string, response_category string, anomaly_score double"
)


def at(text):
    return datetime.fromisoformat(f"2025-03-{text}")


def event(number, customer, time, ip="9.9.9.9", severity="Low", attack="DDoS", score=1.0):
    return (number, customer, ip, time and at(time), attack, severity, "Prevented", score)


def test_campaign_ends_after_more_than_an_hour(spark):
    log = spark.createDataFrame(
        [
            event(1, "A", "30 00:59:59", severity="Critical"),
            event(1, "A", "30 00:59:59", severity="Critical"),  # a copy
            event(2, "B", "30 01:59:59"),  # exactly an hour later
            event(3, None, "30 02:30:00"),
            event(4, "C", "30 03:30:00"),
            event(5, "D", "30 04:30:01"),  # over an hour later
            event(6, "E", "30 04:40:00"),
            event(7, "F", None),
            event(8, "F", "30 03:00:00", ip=None),
        ],
        LOG,
    )
    assert [tuple(row) for row in episodes.attack_campaigns(log).collect()] == [
        ("9.9.9.9", at("30 00:59:59"), at("30 03:30:00"), 4, 3, 1, 4)
    ]


def test_surge_counts_days_without_events(spark):
    # 28 events on one day before: mean 1, deviation sqrt(28), so the threshold is 16.874508.
    quiet = [event(i, customer, "01 08:00:00") for customer in "AB" for i in range(28)]
    days = [event(i, "A", "20 08:00:00") for i in range(16)] + [event(i, "B", "20 08:00:00") for i in range(17)]
    first = [event(i, "C", "20 08:00:00") for i in range(4)] + [event(i, "D", "20 08:00:00") for i in range(5)]
    found = episodes.incident_surges(spark.createDataFrame(quiet + days + first, LOG)).collect()
    assert sorted((r.customer_id, r.incident_date.day, r.incidents, r.threshold) for r in found) == [
        ("A", 1, 28, 0.0), ("B", 1, 28, 0.0), ("B", 20, 17, 16.874508), ("D", 20, 5, 0.0)
    ]


def test_evidence_covers_a_day_with_both_ends(spark):
    cases = spark.createDataFrame(
        [("X", "A", "High", at("10 12:30:00")), ("X", "A", "High", at("10 12:30:00")), ("Y", None, "Low", at("10 12:30:00")), ("Z", "A", "Low", None)],
        "incident_id string, customer_id string, severity string, detection_time timestamp_ntz",
    )
    times = ["09 12:29:59", "09 12:30:00", "09 13:00:00", "10 11:59:59", "10 12:30:00", "10 12:30:01"]
    log = spark.createDataFrame([event(i, "A", time, severity="Critical") for i, time in enumerate(times)], LOG)
    found = {row[0]: tuple(row)[4:] for row in episodes.case_event_evidence(cases, log).collect()}
    assert found == {"X": (4, 4, at("09 12:30:00"), 1440.0), "Y": (0, 0, None, None), "Z": (0, 0, None, None)}


def test_alert_episode_ends_with_a_run_without_it(spark):
    runs = {"01": "ab", "02": "ab", "05": "b", "06": "aab"}
    log = [(customer, "T", at(f"{day} 06:00:00")) for day, held in runs.items() for customer in held]
    found = episodes.alert_episodes(spark.createDataFrame(log, "customer_id string, type string, logged_at timestamp_ntz"))
    assert sorted((r.customer_id, r.episode, r.started_at.day, r.last_seen_at.day, r.runs, r.cleared_at and r.cleared_at.day) for r in found.collect()) == [
        ("a", 1, 1, 2, 2, 5), ("a", 2, 6, 6, 1, None), ("b", 1, 1, 6, 4, None)
    ]


def test_contract_months_add_up(spark):
    accounts = spark.createDataFrame(
        [
            ("M", date(2025, 2, 1), date(2025, 3, 1), 10),
            ("M", date(2025, 2, 2), None, 5),
            ("M", None, date(2025, 2, 2), None),
            ("M", date(2025, 3, 5), date(2025, 3, 20), 99),  # on no first day of a month
        ],
        "account_manager string, contract_start_date date, contract_end_date date, monthly_recurring_revenue int",
    )
    rows = sorted(contracts.contract_revenue_bridge(accounts, months=4).collect())
    counts = [tuple(row)[2:6] for row in rows]
    assert counts == [(1, 1, 0, 2), (2, 1, 2, 1), (1, 0, 0, 1), (1, 0, 0, 1)]
    assert [tuple(map(int, tuple(row)[6:])) for row in rows] == [(0, 10, 0, 10), (10, 5, 10, 5), (5, 0, 0, 5), (5, 0, 0, 5)]


def test_ids_are_conformed_only_to_known_accounts(spark):
    accounts = spark.createDataFrame([("CUST_000000410",), ("cust7",)], "customer_id string")
    ids = {
        "CUST_000000410": ("CUST_000000410", "exact"),
        "cust7": ("cust7", "exact"),
        "\t cust410 ": ("CUST_000000410", "repaired"),
        " cust_000000410": ("CUST_000000410", "repaired"),
        "CUST410\n": ("CUST410\n", "unmatched"),
        "CUST0000000410": ("CUST0000000410", "unmatched"),
        "CUST411": ("CUST411", "unmatched"),
        None: (None, "unmatched"),
    }
    rows = spark.createDataFrame([(x, x) for x in ids], "was string, customer_id string")
    conformed = cleaning.conform_customer_ids(rows, accounts)
    assert {row.was: (row.customer_id, row.matched) for row in conformed.collect()} == ids
    again = cleaning.conform_customer_ids(conformed.filter("matched != 'unmatched'").drop("matched"), accounts)
    assert {row.matched for row in again.collect()} == {"exact"}


def test_cleaned_log_and_rejects_hold_every_row(spark):
    log = spark.createDataFrame(
        [
            event(3, "A", "01 01:00:00"), event(2, "A", "01 01:00:00"), event(2, "A", "01 01:00:00"),
            event(1, "A", "01 01:00:00", score=100.5),  # out of range, so no repeat of it is a duplicate
            event(4, None, "01 01:00:00", score=-1.0),
            event(5, "A", None, ip=None, score=None), event(6, "A", None, ip=None, score=None),
        ],
        LOG,
    )
    judged = cleaning.judge_incident_log(log)
    assert sorted((row.incident_id, row.reason or "") for row in judged.collect()) == [
        (1, "range"), (2, ""), (2, "duplicate"), (3, "duplicate"), (4, "missing"), (5, ""), (6, "duplicate")
    ]
    clean = judged.filter("reason is null").drop("reason")
    assert cleaning.judge_incident_log(clean).filter("reason is not null").isEmpty()


def test_ticket_feed_never_erases_and_merges_in_any_portions(spark):
    tickets = spark.createDataFrame(
        [("t1", "A", "Low", "Login", "Open", date(2025, 1, 1), 3.5)],
        "ticket_id string, customer_id string, priority string, category string, status string, created_date date, hours double",
    )
    responses = spark.createDataFrame([(1, at("02 00:00:00")), (2, at("01 00:00:00"))], "response_id long, fetched_at timestamp_ntz")
    feed = spark.createDataFrame(
        [
            (2, 0, "t1", None, "High", None, "Pending", None),
            (1, 0, "t1", None, None, None, "Closed", at("01 10:00:00")),
            (1, 1, "t2", "B", None, None, "Open", None),
            (1, 2, None, "B", None, None, "Open", None),
        ],
        "response_id long, ticket_index int, ticket_id string, customer_id string, priority string, category string,"
        " status string, created_at timestamp_ntz",
    )
    expected = [
        ("t1", "A", "High", "Login", "Closed", date(2025, 3, 1), 3.5),
        ("t2", "B", None, None, "Open", None, None),
    ]
    merge = cleaning.merge_ticket_feed
    once = merge(tickets, feed, responses)
    in_turn = merge(merge(tickets, feed.filter("response_id = 2"), responses), feed.filter("response_id = 1"), responses)
    for merged in (once, merge(once, feed, responses), in_turn):
        assert sorted(tuple(row) for row in merged.collect()) == expected


def test_no_events_give_no_rows(spark):
    log = spark.createDataFrame([], LOG)
    for operator in (episodes.attack_campaigns, episodes.incident_surges, cleaning.judge_incident_log):
        assert operator(log).isEmpty()
