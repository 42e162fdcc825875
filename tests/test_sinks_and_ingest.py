"""Sinks and ingestion round trips in fresh folders."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from riskweave.sources import ingest, sinks


def test_snapshots_replace_only_their_own_partition(spark, scratch):
    root = os.path.join(scratch, "snapshots")
    a = spark.range(3).withColumn("v", F.lit("a"))
    b = spark.range(5).withColumn("v", F.lit("b"))
    sinks.write_snapshot(a, root, datetime(2026, 1, 1))
    sinks.write_snapshot(b, root, datetime(2026, 1, 2, 8, 30))
    sinks.write_snapshot(b, root, datetime(2026, 1, 1))  # rerun of the first day replaces it
    snaps = spark.read.parquet(os.path.join(root, "snapshots"))
    counts = {r["snapshot_id"]: r["count"] for r in snaps.groupBy("snapshot_id").count().collect()}
    assert counts == {"20260101_000000": 5, "20260102_083000": 5}
    assert sinks.read_latest(spark, root).count() == 5
    assert sinks.read_latest(spark, os.path.join(scratch, "nothing-here")) is None


def test_csv_export_round_trip_with_header(spark, scratch):
    path = os.path.join(scratch, "export")
    df = spark.createDataFrame([("a", 1.5), ("b", None)], "k string, x double")
    sinks.export_csv(df, path)
    sinks.export_csv(df, path)
    back = ingest.scan_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_scan_csv_matches_columns_by_name_and_nulls_bad_values(spark, scratch):
    path = os.path.join(scratch, "swapped.csv")
    with open(path, "w") as fh:
        fh.write("x,k\n2.5,a\nnot-a-number,b\n")
    schema = spark.createDataFrame([], "k string, x double, missing int").schema
    rows = sorted(ingest.scan_csv(spark, path, schema).collect())
    assert [tuple(r) for r in rows] == [("a", 2.5, None), ("b", None, None)]
    empty = ingest.scan_csv(spark, os.path.join(scratch, "absent.csv"), schema, missing_ok=True)
    assert empty.count() == 0


def test_create_if_absent_keeps_the_first_table(spark):
    sinks.materialize(spark.range(2), "sink_test_keep", "create")
    sinks.materialize(spark.range(7), "sink_test_keep", "create")
    assert spark.table("sink_test_keep").count() == 2
    sinks.materialize(spark.range(7), "sink_test_keep", "table")
    assert spark.table("sink_test_keep").count() == 7


def test_raw_load_skips_missing_and_replaces_on_rerun(spark, sf_small):
    names = ["accounts", "no_such_table"]
    first = {r["table_name"]: (r["status"], r["row_count"]) for r in ingest.load_raw_tables(spark, sf_small, names).collect()}
    again = {r["table_name"]: (r["status"], r["row_count"]) for r in ingest.load_raw_tables(spark, sf_small, names).collect()}
    assert first == again
    assert first["no_such_table"] == ("missing", None)
    assert first["accounts"][1] == spark.read.parquet(os.path.join(sf_small, "accounts.parquet")).count()


def test_ticket_payloads_flatten_and_reject(spark):
    # Made-up API responses for the test: good, empty, bad status, truncated, non-object.
    good = {"page": 1, "count": 2, "tickets": [
        {"ticket_id": "T1", "customer_id": "C1", "priority": "High", "status": "Open",
         "created_at": "2025-12-01T21:49:31Z", "category": None, "assignee": {"team": "SOC", "tier": 2},
         "tags": ["vpn", "vpn"]},
        {"ticket_id": "T2", "created_at": "garbage", "assignee": None},
    ]}
    rows = [
        (1, datetime(2025, 12, 1), 200, json.dumps(good)),
        (2, datetime(2025, 12, 1), 200, json.dumps({"page": 2, "tickets": []})),
        (3, datetime(2025, 12, 1), 429, json.dumps({"error": "slow down"})),
        (4, datetime(2025, 12, 1), 200, '{"page": 3, "tickets": [{"ticket_id": "T'),
        (5, datetime(2025, 12, 1), 200, "[1, 2]"),
        (6, datetime(2025, 12, 1), 200, json.dumps({"page": 4})),
    ]
    payloads = spark.createDataFrame(rows, "response_id long, fetched_at timestamp_ntz, http_status int, body string")
    tickets, rejected = ingest.flatten_ticket_payloads(payloads)
    got = {(r.response_id, r.ticket_index): r for r in tickets.collect()}
    assert set(got) == {(1, 0), (1, 1)}
    first = got[(1, 0)]
    assert (first.assignee_team, first.assignee_tier, first.tags) == ("SOC", 2, ["vpn", "vpn"])
    assert first.created_at == datetime(2025, 12, 1, 21, 49, 31)
    second = got[(1, 1)]
    assert second.created_at is None and second.assignee_team is None and second.tags is None
    reasons = {r.response_id: r.reason for r in rejected.collect()}
    assert reasons == {3: "status", 4: "parse", 5: "parse"}


@pytest.mark.parametrize("name", ["accounts"])
def test_load_raw_tables_default_names(spark, sf_small, name):
    out = ingest.load_raw_tables(spark, sf_small)
    assert out.filter(F.col("status") == "loaded").count() == 9
