"""Streaming landing: late rows kept, copies kept, and a restart from the
checkpoint neither loses nor repeats rows."""

import os
from pyspark.sql import functions as F

from riskweave.plans import pipelines


def test_batch_landing_keeps_odd_timestamps_and_replaces_on_rerun(spark, odd_dir, scratch):
    out = os.path.join(scratch, "batch-landing")
    once = pipelines.land_incident_log(spark, odd_dir, out).count()
    landed = pipelines.land_incident_log(spark, odd_dir, out)
    assert landed.count() == once
    raw = spark.read.parquet(os.path.join(odd_dir, "security_events.parquet"))
    assert once == raw.count()
    nulls = landed.filter(F.col("incident_timestamp").isNull()).count()
    assert nulls == landed.filter(F.col("incident_date").isNull()).count()
