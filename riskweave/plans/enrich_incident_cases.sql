-- Staged incident cases with resolution flag, total response minutes and numeric severity.
SELECT *, resolution_time IS NOT NULL AS is_resolved,
  mean_time_to_detect_minutes + mean_time_to_respond_minutes AS total_response_time,
  CAST(CASE severity WHEN 'Critical' THEN 4 WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 1 END AS INTEGER)
    AS severity_score
FROM @stage_incident_cases
