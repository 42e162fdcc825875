"""riskweave: security-operations and account-risk analytics on Apache Spark.

The package turns raw customer, security-log, incident, ticket, usage and survey
tables into security marts, health scores, churn predictions, alerts, dashboard
figures and data-quality checks.  Every operator is a DataFrame-to-DataFrame
function built from Spark's own relational operators, so Catalyst plans it and
the work spreads over the cluster.

Layout:
    functions/  reusable column expressions (rounding, shares, classifications)
    sources/    declared schemas, readers, ingestion of landed files, sinks
    operators/  the analytics: staging, security marts, health, churn, alerts,
                reports and quality checks
    plans/      runnable jobs that read a folder of raw tables and publish results
    streaming/  the streaming ingest of the security log
"""

from riskweave.config import AS_OF

__all__ = ["AS_OF"]
