-- Every case against every event of its customer.
WITH cases AS (SELECT DISTINCT incident_id, customer_id, severity, detection_time FROM @stage_incident_cases),
events AS (SELECT DISTINCT incident_id AS event_id, customer_id, incident_timestamp AS t, severity_level FROM @stage_incident_log)
SELECT c.incident_id, c.customer_id, c.severity, c.detection_time, count(event_id) AS events_before,
       count(*) FILTER (severity_level = 'Critical') AS critical_before, min(t) AS first_event_at,
       date_diff('microsecond', min(t), c.detection_time) / 60000000.0 AS minutes_to_detect
FROM cases c LEFT JOIN events e
  ON e.customer_id = c.customer_id AND t BETWEEN c.detection_time - INTERVAL 24 HOURS AND c.detection_time
GROUP BY 1, 2, 3, 4
