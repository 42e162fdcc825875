SELECT * FROM (SELECT DISTINCT * FROM @stage_incident_log)
WHERE customer_id IS NOT NULL AND attack_type IS NOT NULL AND severity_level IS NOT NULL
  AND coalesce(anomaly_score BETWEEN 0 AND 100, true)
QUALIFY incident_id = min(incident_id) OVER (PARTITION BY customer_id, incident_timestamp, source_ip, attack_type)
