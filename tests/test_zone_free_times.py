"""Hand-worked values: times outside UTC, unrounded means, the digest's order, response status."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskweave.functions.exprs import minutes_between
from riskweave.sources import ingest


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_elapsed_time_ignores_the_session_zone(spark, new_york):
    # The hour from 02:00 is missing on this day in New York.
    times = [("2025-03-09 02:30:00", "2025-03-09 03:30:00.25"), ("2025-03-08 23:59:59.999999", "2025-03-09 00:00:00")]
    df = spark.createDataFrame(times, "a string, b string").select(
        minutes_between(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))
    )
    assert [row[0] for row in df.collect()] == pytest.approx([60 + 0.25 / 60, 1e-6 / 60], rel=1e-9)


def test_api_times_ignore_the_session_zone(spark, new_york):
    texts = ["2025-03-09T02:30:00Z", "2025-03-09T02:30:00.125Z", "2025-03-09", "soon", None]
    df = spark.createDataFrame([(text,) for text in texts], "t string").select(ingest.parse_iso_utc(F.col("t")))
    expected = [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 2, 30, 0, 125000), None, None, None]
    assert [row[0] for row in df.collect()] == expected


def test_response_without_a_status_is_rejected(spark):
    body = '{"page": 1, "count": 0, "tickets": []}'
    payloads = spark.createDataFrame([(1, None, body), (2, 200, body)], "response_id long, http_status int, body string")
    _, rejected = ingest.flatten_ticket_payloads(payloads)
    assert [tuple(row) for row in rejected.collect()] == [(1, "status")]
