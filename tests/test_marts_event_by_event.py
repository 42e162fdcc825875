"""Security marts against a plain count over the events, one at a time."""

from collections import Counter, defaultdict

import pytest

from riskweave.operators import seasonal
from riskweave.plans.common import staged_log

ATTACKS = ["Malware", "DDoS", "Intrusion"]


def gather(log, column):
    found = defaultdict(list)
    for event in log.where(f"{column} is not null").collect():
        found[event[column]].append(event)
    return found


def most_frequent(values, order):
    counts = Counter(values)
    return max(order, key=lambda value: (counts[value], -order.index(value)))


@pytest.fixture(params=["sf_small", "odd_dir"])
def log(request, spark):
    return staged_log(spark, request.getfixturevalue(request.param))


def test_peaks_are_found_without_grouping_by_customer(log):
    assert "customer_id" not in seasonal.seasonal_peaks(log)._jdf.queryExecution().executedPlan().toString()
