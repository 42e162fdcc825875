-- Required fields: no event lacks a customer, attack type or severity.
SELECT 'Missing Critical Fields' AS test_name,
  CASE WHEN count(*) FILTER (WHERE customer_id IS NULL OR attack_type IS NULL OR severity_level IS NULL) = 0
       THEN 'PASS' ELSE 'FAIL' END AS test_result,
  count(*) FILTER (WHERE customer_id IS NULL OR attack_type IS NULL OR severity_level IS NULL) AS violations,
  CAST(NULL AS TIMESTAMP) AS latest_incident, CAST(NULL AS TIMESTAMP) AS expected_threshold
FROM @stage_incident_log
