-- Typed incident cases with normalised severity and fractional resolution hours.
SELECT incident_id, customer_id, incident_type,
  upper(substr(trim(severity), 1, 1)) || lower(substr(trim(severity), 2)) AS severity,
  sla_minutes, worked_within_sla, detection_time, resolution_time, status, false_positive,
  mean_time_to_detect_minutes, mean_time_to_respond_minutes,
  CAST(epoch_us(resolution_time) - epoch_us(detection_time) AS DOUBLE) / 3600000000 AS resolution_hours
FROM incidents
