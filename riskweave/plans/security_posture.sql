-- One-row security posture of the whole log.
WITH k AS (
  SELECT count(*) AS total_incidents, count(*) FILTER (WHERE severity_level = 'Critical') AS critical_incidents,
    count(*) FILTER (WHERE severity_level = 'High') AS high_incidents,
    count(*) FILTER (WHERE action_taken = 'Blocked') AS blocked, count(*) FILTER (WHERE alert_triggered) AS alerted
  FROM @stage_incident_log
)
SELECT total_incidents, critical_incidents, high_incidents,
  coalesce(round(round(100 * blocked::DOUBLE / nullif(total_incidents, 0), 9) * 100) / 100, 0.0) AS prevention_rate,
  coalesce(round(round(100 * alerted::DOUBLE / nullif(total_incidents, 0), 9) * 100) / 100, 0.0) AS alert_coverage,
  coalesce(round(round(100 * critical_incidents::DOUBLE / nullif(total_incidents, 0), 9) * 100) / 100, 0.0)
    AS critical_rate,
  CASE WHEN critical_incidents > 0 THEN 'Critical' WHEN high_incidents > 5 THEN 'High' ELSE 'Good' END
    AS security_posture
FROM k
