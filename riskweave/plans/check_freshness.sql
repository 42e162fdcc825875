-- Freshness: the latest event is at most seven days before 2026-01-01.
SELECT 'Data Freshness Check' AS test_name,
  CASE WHEN max(incident_timestamp) >= TIMESTAMP '2025-12-25 00:00:00' THEN 'PASS' ELSE 'FAIL' END AS test_result,
  CAST(NULL AS BIGINT) AS violations,
  max(incident_timestamp) AS latest_incident,
  TIMESTAMP '2025-12-25 00:00:00' AS expected_threshold
FROM @stage_incident_log
