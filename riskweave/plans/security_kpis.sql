-- One row of security KPIs with recency windows, rates, proxy MTTR and period trends.
WITH k AS (
  SELECT count(DISTINCT customer_id) AS total_customers, count(*) AS total_incidents,
    count(*) FILTER (WHERE severity_level = 'Critical') AS critical_incidents,
    count(*) FILTER (WHERE severity_level = 'High') AS high_incidents,
    count(*) FILTER (WHERE incident_timestamp >= TIMESTAMP '2025-12-31 00:00:00') AS incidents_24h,
    count(*) FILTER (WHERE incident_timestamp >= TIMESTAMP '2025-12-25 00:00:00') AS incidents_7d,
    count(*) FILTER (WHERE incident_timestamp >= TIMESTAMP '2025-12-02 00:00:00') AS incidents_30d,
    count(*) FILTER (WHERE response_category = 'Prevented') AS prevented,
    count(*) FILTER (WHERE alert_triggered) AS alerted,
    avg(anomaly_score) AS raw_anom,
    avg(CASE WHEN alert_triggered THEN 15.0 ELSE 45.0 END) AS raw_mttr,
    count(*) FILTER (WHERE incident_timestamp >= TIMESTAMP '2025-11-02 00:00:00'
                       AND incident_timestamp < TIMESTAMP '2025-12-02 00:00:00') AS prev_incidents,
    count(*) FILTER (WHERE incident_timestamp >= TIMESTAMP '2025-11-02 00:00:00'
                       AND incident_timestamp < TIMESTAMP '2025-12-02 00:00:00'
                       AND severity_level = 'Critical') AS prev_critical,
    count(*) FILTER (WHERE incident_timestamp >= TIMESTAMP '2025-11-02 00:00:00'
                       AND incident_timestamp < TIMESTAMP '2025-12-02 00:00:00'
                       AND response_category = 'Prevented') AS prev_prevented
  FROM @stage_incident_log
), r AS (
  SELECT *,
    round(round(100 * prevented::DOUBLE / nullif(total_incidents, 0), 9) * 100) / 100 AS prevention_rate,
    round(round(100 * alerted::DOUBLE / nullif(total_incidents, 0), 9) * 100) / 100 AS alert_coverage,
    round(round(100 * critical_incidents::DOUBLE / nullif(total_incidents, 0), 9) * 100) / 100 AS critical_rate,
    coalesce(round(round(100 * (incidents_30d - prev_incidents)::DOUBLE / nullif(prev_incidents, 0), 9) * 100) / 100, 0.0)
      AS incident_trend_pct,
    coalesce(round(round(100 * (critical_incidents - prev_critical)::DOUBLE / nullif(prev_critical, 0), 9) * 100) / 100, 0.0)
      AS critical_trend_pct,
    coalesce(round(round(100 * (prevented - prev_prevented)::DOUBLE / nullif(prev_prevented, 0), 9) * 100) / 100, 0.0)
      AS prevention_trend_pct
  FROM k
)
SELECT total_customers, total_incidents, critical_incidents, high_incidents, incidents_24h, incidents_7d,
  incidents_30d, prevention_rate, alert_coverage, critical_rate,
  round(round(raw_anom, 9) * 100) / 100 AS avg_anomaly_score,
  round(round(raw_mttr, 9) * 10) / 10 AS mttr_minutes,
  incident_trend_pct, critical_trend_pct, prevention_trend_pct,
  CASE WHEN critical_rate > 20 THEN 'Critical' WHEN critical_rate > 10 THEN 'High'
       WHEN critical_rate > 5 THEN 'Medium' ELSE 'Good' END AS security_posture,
  CASE WHEN prevention_rate >= 80 THEN 'Excellent' WHEN prevention_rate >= 60 THEN 'Good'
       WHEN prevention_rate >= 40 THEN 'Fair' ELSE 'Poor' END AS prevention_status,
  CASE WHEN alert_coverage >= 90 THEN 'Excellent' WHEN alert_coverage >= 70 THEN 'Good'
       WHEN alert_coverage >= 50 THEN 'Fair' ELSE 'Poor' END AS detection_status,
  CASE WHEN incident_trend_pct <= -10 THEN 'Improving' WHEN incident_trend_pct <= 10 THEN 'Stable'
       WHEN incident_trend_pct <= 25 THEN 'Concerning' ELSE 'Critical' END AS trend_status,
  TIMESTAMP '2026-01-01 00:00:00' AS last_updated
FROM r
