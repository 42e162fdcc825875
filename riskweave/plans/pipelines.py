"""End-to-end jobs that land, publish, export and refresh.

Every job replaces what it wrote before (full overwrite), so a rerun over the
same input gives the same result.  Written tables double as lineage cuts: a
later step reads the written data, not the plan that produced it, so a lost
executor never forces a recomputation from the raw files.
"""

from __future__ import annotations

import hashlib
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.config import AS_OF, AlertConfig, ChurnModelConfig
from riskweave.operators import (
    alerts,
    churn,
    clustering,
    health,
    profile_state,
    quality,
    reports,
    seasonal,
    security,
    sequences,
    staging,
)
from riskweave.plans import accounts as account_jobs
from riskweave.plans.common import raw, staged_cases, staged_log
from riskweave.session import ensure_checkpoint_dir, job_dir
from riskweave.sources import ingest, sinks
from riskweave.sources.tables import table_path
from riskweave.streaming import landing


def _source_key(base: str) -> str:
    return hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]


def _status_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# --- landing ----------------------------------------------------------------


def raw_tables_load(spark: SparkSession, base: str, names: list[str] | None = None) -> DataFrame:
    """Load each raw file of ``base`` into a table of its name; one status row per name."""
    return ingest.load_raw_tables(spark, base, names)


def land_incident_log(spark: SparkSession, base: str, out_path: str) -> DataFrame:
    """Write the staged log as Parquet partitioned by event date and read it back.

    The raw log is read with its declared schema, columns matched by name.
    Rows with NULL, 1970 or future timestamps keep their own date partitions.
    """
    staged = landing.stage_by_day(raw(spark, base, "security_events"))
    staged.write.mode("overwrite").partitionBy("incident_date").parquet(out_path)
    return landing.read_landed(spark, out_path)


def incident_log_landing(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    path = out_path or f"{job_dir(spark, 'incident_log_landing')}/{_source_key(base)}"
    return land_incident_log(spark, base, path)


def incident_log_stream_landing(
    spark: SparkSession, base: str, out_path: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int = landing.FILES_PER_BATCH,
) -> DataFrame:
    """Stream the raw log into the landed table and return the table read back.

    Rerunning with the same checkpoint resumes exactly once: files already
    committed are not read again.
    """
    root = f"{job_dir(spark, 'incident_log_stream_landing')}/{_source_key(base)}"
    out_path = out_path or f"{root}/table"
    checkpoint = checkpoint or f"{root}/checkpoint"
    source = landing.exact_glob(table_path(base, "security_events"))
    query = landing.start_stream_landing(spark, source, out_path, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    return landing.read_landed(spark, out_path)


def read_profile_state(spark: SparkSession, state_path: str) -> DataFrame | None:
    """The stored profile state, or None before its first refresh."""
    try:
        return spark.read.parquet(state_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def incident_profile_incremental(
    spark: SparkSession, base: str, as_of: datetime = AS_OF, root: str | None = None,
    dates: list[date] | None = None,
) -> DataFrame:
    """Daily incident profiles that read only what is new in the log.

    Three steps, each cheap on a long history: the streaming landing appends
    just the raw files not seen before (its checkpoint makes this exactly
    once); the profile state recomputes only days with new rows, however old; the
    profile merges the state with recency counts from the last month of
    landed days.  ``dates`` forces days to be recomputed, e.g. after late rows.
    The result equals ``incident_profile`` over the whole log.
    """
    ensure_checkpoint_dir(spark)
    root = root or f"{job_dir(spark, 'incident_profile_incremental')}/{_source_key(base)}"
    source = landing.exact_glob(table_path(base, "security_events"))
    landing.start_stream_landing(spark, source, f"{root}/landed", f"{root}/landing-checkpoint").awaitTermination()
    landed = landing.read_landed(spark, f"{root}/landed")
    state_path = f"{root}/state"
    profile_state.refresh_profile_state(landed, read_profile_state(spark, state_path), state_path, dates)
    return profile_state.merged_profile(spark.read.parquet(state_path), landed, as_of)


# --- security marts -----------------------------------------------------------

MART_TABLES = [
    "incident_profile",
    "daily_incidents",
    "ip_reputation",
    "segment_risk",
    "security_kpis",
    "attack_patterns",
    "cluster_summary",
    "next_attack_forecast",
    "seasonal_report",
    "resolution_risk",
]


def security_marts_build(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                         landed_path: str | None = None, parallelism: int = 4) -> DataFrame:
    """Rebuild the two staging views and the ten marts, then run the quality report.

    With ``landed_path`` (the output of the log landing) the marts read the
    landed, date-partitioned table instead of staging the raw log again.
    Marts are written concurrently.  Returns one row per published object with
    its kind and row count; the quality rows are kept in
    ``security_quality_report``.
    """
    customers = staging.stage_customers(raw(spark, base, "accounts"))
    if landed_path:
        log = landing.read_landed(spark, landed_path).drop("incident_date")
    else:
        log = staged_log(spark, base)
    sinks.materialize(customers, "stage_customers", "view")
    sinks.materialize(log, "stage_incident_log", "view")
    features = clustering.threat_features(log)
    marts = {
        "incident_profile": security.incident_profile(log, as_of),
        "daily_incidents": security.daily_incidents(log),
        "ip_reputation": security.ip_reputation(log, as_of),
        "segment_risk": security.segment_risk(log),
        "security_kpis": security.security_kpis(log, as_of),
        "attack_patterns": sequences.attack_patterns(sequences.attack_chains(log)),
        "cluster_summary": clustering.cluster_summary(clustering.threat_clusters(features)),
        "next_attack_forecast": sequences.next_attack_forecast(log, as_of),
        "seasonal_report": seasonal.seasonal_report(log, as_of),
        "resolution_risk": health.resolution_risk(customers, staged_cases(spark, base)),
    }
    counts = sinks.materialize_all(marts, "table", parallelism)
    view_counts = customers.count(), log.count()
    rows = [
        ("stage_customers", "view", view_counts[0]),
        ("stage_incident_log", "view", view_counts[1]),
    ]
    rows += [(name, "table", counts[name]) for name in MART_TABLES]
    sinks.materialize(quality.quality_report(log, as_of), "security_quality_report", "table")
    return _status_frame(spark, rows, "object_name string, kind string, row_count bigint")


EVENT_COUNTS = {
    "incident_profile": "total_incidents",
    "daily_incidents": "total_daily_incidents",
    "ip_reputation": "total_incidents",
    "segment_risk": "total_incidents",
    "security_kpis": "total_incidents",
}


def security_marts_from_landed(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                               landed_path: str | None = None) -> DataFrame:
    """Land the log once by event date, then build the ten marts from the landed table.

    Returns one row per published table: its rows, and the events that its rows add up
    to where it counts events.
    """
    path = landed_path or f"{job_dir(spark, 'security_marts_from_landed')}/{_source_key(base)}"
    land_incident_log(spark, base, path)
    built = security_marts_build(spark, base, as_of, path)
    counts = {row.object_name: row.row_count for row in built.collect()}
    rows = []
    for name in MART_TABLES:
        column = EVENT_COUNTS.get(name)
        events = spark.table(name).agg(F.sum(column).cast("bigint")).first()[0] if column else None
        rows.append((name, counts[name], events))
    return _status_frame(spark, rows, "object_name string, row_count bigint, total_events bigint")


def anomaly_risk_tables(spark: SparkSession, base: str) -> DataFrame:
    """Publish staged customers and the slim log (create-if-absent) and the anomaly risk table."""
    customers = staging.stage_customers(raw(spark, base, "accounts"))
    slim = staging.stage_incident_slim(raw(spark, base, "security_events"))
    sinks.materialize(customers, "stage_customers", "create")
    sinks.materialize(slim, "stage_incident_slim", "create")
    risk = health.anomaly_risk(customers, slim)
    sinks.materialize(risk, "anomaly_risk", "table")
    return spark.table("anomaly_risk")


def resolution_risk_export(spark: SparkSession, base: str, out_path: str | None = None,
                           critical_level: str = "Critical") -> DataFrame:
    """Score accounts by critical cases and resolution time and export a header CSV."""
    risk = account_jobs.resolution_risk(spark, base, critical_level)
    sinks.export_csv(risk, out_path or f"{job_dir(spark, 'resolution_risk_export')}/csv")
    return risk


# --- health snapshot and dashboards ------------------------------------------


def _snapshot_root(spark: SparkSession, base: str) -> str:
    return f"{job_dir(spark, 'health_snapshots')}/{_source_key(base)}"


def health_snapshot_publish(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                            root: str | None = None) -> DataFrame:
    """Write the health scores as snapshot and latest copy; return the category distribution."""
    root = root or _snapshot_root(spark, base)
    sinks.write_snapshot(account_jobs.health_scores(spark, base), root, as_of)
    return health.health_distribution(spark.read.parquet(f"{root}/latest"))


def executive_dashboard_refresh(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                                root: str | None = None) -> DataFrame:
    """One-row executive summary from the latest health snapshot (written first if absent)."""
    root = root or _snapshot_root(spark, base)
    scores = sinks.read_latest(spark, root)
    if scores is None:
        sinks.write_snapshot(account_jobs.health_scores(spark, base), root, as_of)
        scores = spark.read.parquet(f"{root}/latest")
    return reports.executive_summary(
        scores, raw(spark, base, "tickets"), raw(spark, base, "incidents"), raw(spark, base, "product_usage")
    )


DASHBOARD_TABLES = [
    "portfolio_overview",
    "security_posture",
    "top_threat_ips",
    "attack_histograms",
    "segment_overview",
    "customer_profile",
    "portfolio_profile",
    "risk_distribution",
    "ticket_status_breakdown",
]


def dashboard_tables_publish(spark: SparkSession, base: str, parallelism: int = 4) -> DataFrame:
    """Precompute the web dashboard figures as tables replaced in full; one row per table."""
    frames = {name: getattr(account_jobs, name)(spark, base) for name in DASHBOARD_TABLES}
    counts = sinks.materialize_all(frames, "table", parallelism)
    rows = [(name, counts[name]) for name in DASHBOARD_TABLES]
    return _status_frame(spark, rows, "object_name string, row_count bigint")


# --- churn runs -------------------------------------------------------------


def _features_table(spark: SparkSession, base: str, as_of: datetime) -> DataFrame:
    """Churn features written once and read back, so training and scoring share them."""
    from riskweave.plans.churn import churn_features

    ensure_checkpoint_dir(spark)
    return churn_features(spark, base, as_of).checkpoint()


def churn_prediction_export(spark: SparkSession, base: str, out_dir: str | None = None,
                            model_path: str | None = None, as_of: datetime = AS_OF,
                            config: ChurnModelConfig = ChurnModelConfig()) -> DataFrame:
    """Train (or reuse) the churn forest, score accounts still under contract, band and export."""
    root = out_dir or f"{job_dir(spark, 'churn_prediction_export')}/{_source_key(base)}"
    features = _features_table(spark, base, as_of)
    model = churn.load_or_train(features, model_path or f"{root}/model", config)
    scored = churn.churn_probabilities(model, features.filter(F.col("churned") == 0))
    bands = churn.churn_bands(scored).orderBy(F.col("churn_probability").desc(), F.col("customer_id").asc())
    sinks.export_csv(bands, f"{root}/predictions")
    sinks.export_csv(bands.filter(F.col("risk_band") == "High"), f"{root}/high_risk")
    return bands


def daily_churn_alert_run(spark: SparkSession, base: str, out_dir: str | None = None, as_of: datetime = AS_OF,
                          config: AlertConfig = AlertConfig(),
                          model_config: ChurnModelConfig = ChurnModelConfig()) -> DataFrame:
    """Daily run: features, retrain, score, risk signals, alerts appended to the log, digest."""
    root = out_dir or f"{job_dir(spark, 'daily_churn_alert_run')}/{_source_key(base)}"
    features = _features_table(spark, base, as_of)
    model = churn.train_churn_model(features, f"{root}/model", model_config)
    # Not churned means the contract ends after as_of or has no end date: the
    # accounts still under contract.
    predictions = churn.churn_probabilities(model, features.filter(F.col("churned") == 0)).select(
        "customer_id", "churn_probability"
    )
    signals = alerts.risk_signals(
        predictions, raw(spark, base, "accounts"), raw(spark, base, "tickets"), raw(spark, base, "incidents"),
        raw(spark, base, "usage_daily"), as_of,
    )
    fired = alerts.generate_alerts(signals, config, as_of).checkpoint()
    log_path = f"{root}/alert_log"
    sinks.append_alert_log(fired, log_path)
    return alerts.alert_digest(fired)


# --- help-desk API ------------------------------------------------------------


def ticket_api_ingest(spark: SparkSession, base: str, out_dir: str | None = None,
                      extracted_at: datetime = AS_OF) -> DataFrame:
    """Flatten landed API responses; write the tickets table and the rejected list."""
    root = out_dir or f"{job_dir(spark, 'ticket_api_ingest')}/{_source_key(base)}"
    tickets, rejected = ingest.flatten_ticket_payloads(raw(spark, base, "ticket_payloads"), extracted_at)
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    tickets.write.mode("overwrite").parquet(f"{root}/tickets")
    return spark.read.parquet(f"{root}/tickets")
