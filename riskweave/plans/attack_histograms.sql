-- Event counts by attack type, severity, hour (24 slots) and weekday (7 slots).
WITH l AS (SELECT * FROM @stage_incident_log)
SELECT 'type' AS dimension, attack_type AS bucket, count(*) AS incidents FROM l GROUP BY 2
UNION ALL SELECT 'severity', severity_level, count(*) FROM l GROUP BY 2
UNION ALL SELECT 'hour', CAST(h.range AS VARCHAR), count(l.incident_timestamp)
  FROM range(24) h LEFT JOIN l ON hour(l.incident_timestamp) = h.range GROUP BY h.range
UNION ALL SELECT 'weekday', CAST(d.range AS VARCHAR), count(l.incident_timestamp)
  FROM range(7) d LEFT JOIN l ON dayofweek(l.incident_timestamp) = d.range GROUP BY d.range
