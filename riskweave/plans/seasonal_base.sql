-- Base grain of the seasonal profiles with count and mean severity per group.
SELECT CAST(date_trunc('week', incident_timestamp) AS DATE) AS week_start,
  CAST(date_trunc('month', incident_timestamp) AS DATE) AS month_start,
  CAST(hour(incident_timestamp) AS INTEGER) AS hour_of_day,
  CAST(dayofweek(incident_timestamp) AS INTEGER) AS day_of_week,
  CAST(month(incident_timestamp) AS INTEGER) AS month_of_year,
  CAST(quarter(incident_timestamp) AS INTEGER) AS quarter,
  attack_type, severity_level, customer_id,
  count(*) AS n, avg(severity_score) AS mean_severity
FROM @stage_incident_log
WHERE incident_timestamp IS NOT NULL
GROUP BY ALL
