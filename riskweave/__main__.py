"""Run one job from the command line.

    python -m riskweave JOB RAW_DIR [--output PATH] [--format parquet|csv|show]
    spark-submit --py-files riskweave.zip riskweave/__main__.py JOB RAW_DIR ...

``RAW_DIR`` is the folder holding the raw tables.  The result is written to
``--output`` (replacing what is there) or shown.  Session settings come from
``spark-submit``; ``spark.checkpoint.dir`` must name a shared folder for jobs
that write.  ``--alert-settings`` names a JSON file with thresholds and switches
for the alert jobs.
"""

from __future__ import annotations

import argparse
import sys

from riskweave.config import load_alert_config
from riskweave.plans.catalog import jobs
from riskweave.session import build_session

ALERT_JOBS = ("alert_digest", "daily_churn_alert_run", "generate_alerts")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riskweave", description="Run a riskweave job.")
    parser.add_argument("job", choices=sorted(jobs()), metavar="JOB")
    parser.add_argument("raw_dir")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "show"])
    parser.add_argument("--alert-settings", metavar="FILE")
    args = parser.parse_args(argv)
    options = {}
    if args.alert_settings:
        if args.job not in ALERT_JOBS:
            parser.error(f"--alert-settings goes with {', '.join(ALERT_JOBS)}")
        options["config"] = load_alert_config(args.alert_settings)
    spark = build_session(app_name=f"riskweave-{args.job}")
    result = jobs()[args.job](spark, args.raw_dir, **options)
    if args.format == "show" or not args.output:
        result.show(50, truncate=False)
    elif args.format == "csv":
        result.write.mode("overwrite").option("header", True).csv(args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
