-- Score range: anomaly scores lie between 0 and 100 (NULL passes).
SELECT 'Anomaly Score Range' AS test_name,
  CASE WHEN count(*) FILTER (WHERE anomaly_score < 0 OR anomaly_score > 100) = 0 THEN 'PASS' ELSE 'FAIL' END
    AS test_result,
  count(*) FILTER (WHERE anomaly_score < 0 OR anomaly_score > 100) AS violations,
  CAST(NULL AS TIMESTAMP) AS latest_incident, CAST(NULL AS TIMESTAMP) AS expected_threshold
FROM @stage_incident_log
