-- Six-column incident view of the raw log with a three-place decimal anomaly score.
SELECT customer_id, attack_type AS incident_type, severity_level AS severity, event_timestamp AS detection_time,
  malware_indicators,
  CAST(round(round(anomaly_scores, 9) * 1000) / 1000 AS DECIMAL(18,3)) AS anomaly_score
FROM security_events
