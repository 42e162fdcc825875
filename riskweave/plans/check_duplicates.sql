-- Duplicates: keys (customer, time, source, attack) seen more than once, counted once each.
SELECT 'Duplicate Incidents' AS test_name,
  CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS test_result,
  count(*) AS violations,
  CAST(NULL AS TIMESTAMP) AS latest_incident, CAST(NULL AS TIMESTAMP) AS expected_threshold
FROM (
  SELECT customer_id, incident_timestamp, source_ip, attack_type
  FROM @stage_incident_log
  GROUP BY ALL HAVING count(*) > 1
)
