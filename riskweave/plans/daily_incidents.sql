-- Customer-day incident summary: means of group means and 7-active-day moving averages.
WITH g AS (
  SELECT CAST(incident_timestamp AS DATE) AS incident_date, customer_id, attack_type, severity_level,
    response_category, count(*) AS n,
    count(*) FILTER (WHERE has_malware_indicators) AS mf,
    count(*) FILTER (WHERE alert_triggered) AS af,
    avg(severity_score) AS ms, avg(anomaly_score) AS ma
  FROM @stage_incident_log
  WHERE customer_id IS NOT NULL AND incident_timestamp IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
), d AS (
  SELECT incident_date, customer_id,
    CAST(sum(n) AS BIGINT) AS total_daily_incidents,
    CAST(sum(CASE WHEN severity_level = 'Critical' THEN n ELSE 0 END) AS BIGINT) AS critical_count,
    CAST(sum(CASE WHEN severity_level = 'High' THEN n ELSE 0 END) AS BIGINT) AS high_count,
    CAST(sum(CASE WHEN severity_level = 'Medium' THEN n ELSE 0 END) AS BIGINT) AS medium_count,
    CAST(sum(CASE WHEN severity_level = 'Low' THEN n ELSE 0 END) AS BIGINT) AS low_count,
    CAST(sum(CASE WHEN attack_type = 'Malware' THEN n ELSE 0 END) AS BIGINT) AS malware_incidents,
    CAST(sum(CASE WHEN attack_type = 'DDoS' THEN n ELSE 0 END) AS BIGINT) AS ddos_incidents,
    CAST(sum(CASE WHEN attack_type = 'Intrusion' THEN n ELSE 0 END) AS BIGINT) AS intrusion_incidents,
    CAST(sum(CASE WHEN response_category = 'Prevented' THEN n ELSE 0 END) AS BIGINT) AS prevented_count,
    CAST(sum(CASE WHEN response_category = 'Detected' THEN n ELSE 0 END) AS BIGINT) AS detected_count,
    CAST(sum(CASE WHEN response_category = 'Ignored' THEN n ELSE 0 END) AS BIGINT) AS ignored_count,
    CAST(sum(mf) AS BIGINT) AS total_malware_indicators,
    CAST(sum(af) AS BIGINT) AS total_alerts,
    avg(ms) AS raw_sev, avg(ma) AS raw_anom
  FROM g GROUP BY 1, 2
)
SELECT incident_date, customer_id, total_daily_incidents, critical_count, high_count, medium_count, low_count,
  malware_incidents, ddos_incidents, intrusion_incidents, prevented_count, detected_count, ignored_count,
  total_malware_indicators, total_alerts,
  round(round(raw_sev, 9) * 100) / 100 AS daily_avg_severity,
  round(round(raw_anom, 9) * 100) / 100 AS daily_avg_anomaly,
  round(round(100 * prevented_count::DOUBLE / total_daily_incidents, 9) * 100) / 100 AS daily_prevention_rate_pct,
  CASE WHEN critical_count >= 1 THEN 'Critical' WHEN high_count >= 2 THEN 'High'
       WHEN high_count >= 1 OR medium_count >= 3 THEN 'Medium' ELSE 'Low' END AS daily_risk_level,
  avg(total_daily_incidents) OVER w AS incidents_7day_avg,
  avg(raw_sev) OVER w AS severity_7day_avg
FROM d
WINDOW w AS (PARTITION BY customer_id ORDER BY incident_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
