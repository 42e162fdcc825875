"""Published tables survive reruns: in new sessions, with readers, and with other columns."""

import json
import os
import subprocess
import sys

from riskweave.sources import sinks

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
SESSION = """
import json, sys
from riskweave.plans import pipelines
from riskweave.session import build_session
folder, base, job = sys.argv[1:]
spark = build_session("local[4]", **{"spark.sql.shuffle.partitions": "4", "spark.sql.warehouse.dir": folder + "/warehouse",
                                     "spark.checkpoint.dir": folder + "/shared"})
rows = getattr(pipelines, job)(spark, base).collect()
print("ROWS " + json.dumps({row.object_name: row.row_count for row in rows}))
"""


def _run(job: str, folder: str, base: str) -> dict:
    """Row counts of ``job`` in a session of its own."""
    done = subprocess.run(
        [sys.executable, "-c", SESSION, folder, base, job], capture_output=True, text=True, cwd=ROOT, timeout=600
    )
    assert done.returncode == 0, done.stderr[-3000:]
    return json.loads(next(line for line in done.stdout.splitlines() if line.startswith("ROWS "))[5:])


def test_a_second_session_publishes_the_same_tables(tmp_path, sf_small):
    built = _run("security_marts_build", str(tmp_path), sf_small)
    landed = _run("security_marts_from_landed", str(tmp_path), sf_small)
    assert len(landed) == 10 and landed == {name: built[name] for name in landed}


def test_readers_keep_their_version_and_names_get_the_new_one(spark):
    assert sinks.materialize(spark.range(5), "versions_test") == 5
    before = spark.table("versions_test")
    assert sinks.materialize(spark.range(8), "versions_test") == 8
    assert before.count() == 5 and spark.table("versions_test").count() == 8
    # from itself, and with other columns
    grown = spark.table("versions_test").selectExpr("id", "id * 2 AS twice").where("id < 3")
    assert sinks.materialize(grown, "versions_test") == 3
    assert spark.table("versions_test").columns == ["id", "twice"]


def test_a_view_of_the_same_name_does_not_stop_a_table(spark):
    sinks.materialize(spark.range(2), "view_and_table_test", "view")
    assert sinks.materialize(spark.range(3), "view_and_table_test", "create") == 3
    assert sinks.materialize(spark.range(9), "view_and_table_test", "create") == 3


def test_an_empty_result_has_a_table(spark):
    assert sinks.materialize(spark.range(0), "empty_test") == 0
    assert spark.table("empty_test").columns == ["id"]
