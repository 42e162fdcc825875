"""Cleaning what sources deliver: the security log, the help-desk feed and customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.operators.contracts import conformed_id

KEY = "customer_id"

#: Columns whose repetition makes an event a duplicate.
SAME_EVENT = [KEY, "incident_timestamp", "source_ip", "attack_type"]


def judge_incident_log(log: DataFrame) -> DataFrame:
    """The staged security log with the ``reason`` to reject a row, null for clean ones.

    ``missing``: no customer, attack type or severity; ``range``: an anomaly score outside
    0 to 100; ``duplicate``: a repeat, among the other rows, of one customer, time, source
    address and attack type (nulls equal each other), of which the smallest id is kept.
    """
    reason = (
        F.when(F.col(KEY).isNull() | F.col("attack_type").isNull() | F.col("severity_level").isNull(), "missing")
        .when(~F.coalesce(F.col("anomaly_score").between(0, 100), F.lit(True)), "range")
    )
    # Rejected rows are spread by their id, so those without a customer don't meet in one task.
    judged = log.withColumn("reason", reason).withColumn("_spread", F.when(F.col("reason").isNotNull(), F.col("incident_id")))
    repeat = F.row_number().over(Window.partitionBy(*SAME_EVENT, "_spread").orderBy("incident_id"))
    return (
        judged.withColumn("_repeat", repeat)
        .withColumn("reason", F.when(F.col("reason").isNull() & (F.col("_repeat") > 1), "duplicate").otherwise(F.col("reason")))
        .drop("_spread", "_repeat")
    )


def merge_ticket_feed(tickets: DataFrame, feed: DataFrame, responses: DataFrame) -> DataFrame:
    """Support tickets in their latest state, with those that only the help-desk feed holds.

    ``feed`` holds flattened API tickets, ``responses`` when each response was fetched.
    Each field takes its newest known value from the feed, so a missing field never erases
    one; merging a feed again changes nothing.
    """
    order = F.struct("fetched_at", "response_id", "ticket_index")
    values = {
        **{c: F.col(c) for c in (KEY, "priority", "category", "status")},
        "created_date": F.to_date("created_at"),
    }
    latest = (
        feed.filter(F.col("ticket_id").isNotNull())
        .join(responses.select("response_id", "fetched_at"), "response_id")
        .groupBy("ticket_id")
        .agg(*(F.max_by(value, F.when(value.isNotNull(), order)).alias(f"_{name}") for name, value in values.items()))
    )
    return tickets.join(latest, "ticket_id", "full").select(
        *(F.coalesce(f"_{c}", c).alias(c) if c in values else F.col(c) for c in tickets.columns)
    )


def conform_customer_ids(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """``rows`` with the ids of the account master, and how each was ``matched``.

    ``exact`` ids are those of an account; ``repaired`` ones become one without spaces and
    tabs around them, in capitals, with an underscore and nine digits; others, null
    included, stay as they are and are ``unmatched``.
    """
    known = accounts.select(F.col(KEY).alias("_account")).distinct()
    plain = F.regexp_replace(KEY, r"^[ \t]+|[ \t]+\z", "")
    capital = F.translate(plain, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    exact = known.withColumnRenamed("_account", "_exact")
    return (
        rows.join(exact, F.col(KEY) == F.col("_exact"), "left")
        .withColumn("_repaired", F.when(F.col("_exact").isNull(), conformed_id(capital)))
        .join(known, F.col("_repaired") == F.col("_account"), "left")
        .withColumn(
            "matched",
            F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_account").isNotNull(), "repaired").otherwise("unmatched"),
        )
        .withColumn(KEY, F.coalesce("_account", KEY))
        .drop("_exact", "_repaired", "_account")
    )
