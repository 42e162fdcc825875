"""The command-line runner writes a job's result where it is told."""

import os

from riskweave.__main__ import main
from riskweave.plans.catalog import jobs


def test_catalog_lists_folder_jobs_only():
    names = jobs()
    assert "incident_profile" in names and "security_marts_build" in names
    assert "land_incident_log" not in names  # needs an output path


def test_cli_writes_a_job_result(spark, sf_small, scratch):
    out = os.path.join(scratch, "cli-posture")
    assert main(["security_posture", sf_small, "--output", out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.count() == 1 and "security_posture" in back.columns
