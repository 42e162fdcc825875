-- Twelve behavioural features per customer for threat segmentation.
SELECT customer_id,
  count(*) AS incident_count,
  avg(severity_score) AS avg_severity,
  avg(anomaly_score) AS avg_anomaly,
  count(DISTINCT attack_type) AS attack_variety,
  count(DISTINCT source_ip) AS unique_ips,
  count(DISTINCT network_segment) AS segments_affected,
  avg(CASE WHEN response_category = 'Prevented' THEN 1.0 ELSE 0.0 END) AS prevention_rate,
  stddev_samp(hour(incident_timestamp)) AS hour_variance,
  count(*) FILTER (WHERE hour(incident_timestamp) BETWEEN 0 AND 6) AS night_incidents,
  count(*) FILTER (WHERE dayofweek(incident_timestamp) IN (0, 6)) AS weekend_incidents,
  count(*) FILTER (WHERE attack_sophistication = 'Advanced') AS advanced_attacks,
  count(*) FILTER (WHERE geo_risk_level = 'High Risk Geography') AS high_risk_geo_attacks
FROM @stage_incident_log
WHERE customer_id IS NOT NULL
GROUP BY customer_id
