"""Jobs that clean sources before others use them, and set aside what they reject."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.exprs import count_if
from riskweave.operators import cleaning
from riskweave.plans.common import raw, staged_log
from riskweave.sources import ingest, sinks

#: Tables whose customer ids are conformed to the account master.
CUSTOMER_TABLES = ("contract_events", "feedback", "incidents", "product_usage", "security_events", "tickets", "usage_daily")


def incident_log_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Publish the clean security log as ``clean_incident_log`` and return it.

    Rejected rows are published as ``rejected_incident_log``, with the reason.
    """
    judged = cleaning.judge_incident_log(staged_log(spark, base))
    reason = F.col("reason")
    sinks.materialize_all(
        {
            "clean_incident_log": judged.filter(reason.isNull()).drop("reason"),
            "rejected_incident_log": judged.filter(reason.isNotNull()),
        }
    )
    return spark.table("clean_incident_log")


def ticket_feed_merge(spark: SparkSession, base: str) -> DataFrame:
    """Publish the support tickets, merged with the help-desk feed, as ``tickets`` and return them.

    Responses that can't be read are published as ``rejected_ticket_responses``.
    """
    responses = raw(spark, base, "ticket_payloads")
    feed, rejected = ingest.flatten_ticket_payloads(responses)
    merged = cleaning.merge_ticket_feed(raw(spark, base, "tickets"), feed, responses)
    sinks.materialize_all({"tickets": merged, "rejected_ticket_responses": rejected})
    return spark.table("tickets")


def conformed_sources_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish each customer table with the ids of the account master as ``conformed_<table>``.

    Returns how many rows of each matched an account.  Rows without one are published as
    ``unmatched_customer_rows``: their table, original customer id and all fields as JSON.
    """
    accounts = raw(spark, base, "accounts")
    published, unmatched, counts = {}, [], {}
    for name in CUSTOMER_TABLES:
        rows = cleaning.conform_customer_ids(raw(spark, base, name), accounts)
        matched = F.col("matched")
        counts[name] = Observation()
        counted = rows.observe(
            counts[name],
            F.count(F.lit(1)).alias("rows"),
            *(count_if(matched == how).alias(how) for how in ("exact", "repaired", "unmatched")),
        )
        published[f"conformed_{name}"] = counted.filter(matched != "unmatched").drop("matched")
        fields = F.to_json(F.struct(*(c for c in rows.columns if c != "matched"))).alias("fields")
        unmatched.append(rows.filter(matched == "unmatched").select(F.lit(name).alias("table_name"), "customer_id", fields))
    sinks.materialize_all({**published, "unmatched_customer_rows": reduce(DataFrame.unionByName, unmatched)})
    found = [(name, *(counts[name].get[c] for c in ("rows", "exact", "repaired", "unmatched"))) for name in CUSTOMER_TABLES]
    columns = ("row_count", "exact_rows", "repaired_rows", "unmatched_rows")
    return spark.createDataFrame(found, "table_name string, " + ", ".join(f"{c} bigint" for c in columns))
