-- Support tickets plus one Incident Generated ticket per high or critical incident case.
SELECT ticket_id, customer_id, ticket_type, priority, category, status, created_date, resolved_date,
  resolution_time_hours, escalated, satisfaction_score, related_incident_id
FROM tickets
UNION ALL
SELECT 'TKT_' || incident_id, customer_id, 'Incident Generated', severity, CAST(NULL AS VARCHAR), status,
  CAST(detection_time AS DATE), CAST(NULL AS TIMESTAMP), CAST(NULL AS DOUBLE), severity = 'Critical',
  CAST(NULL AS DOUBLE), incident_id
FROM (SELECT DISTINCT ON (incident_id) * FROM @stage_incident_cases WHERE severity IN ('High', 'Critical'))
