-- Twelve churn features and the churn label per account (as_of 2026-01-01).
WITH t AS (
  SELECT customer_id, count(*) AS ticket_count, avg(resolution_time_hours) AS avg_resolution_time,
    avg(satisfaction_score) AS avg_satisfaction FROM tickets GROUP BY 1
), c AS (
  SELECT customer_id, count(*) AS incident_count, avg(severity_score) AS avg_severity
  FROM @enrich_incident_cases GROUP BY 1
), u AS (
  SELECT customer_id, avg(daily_active_users) AS avg_daily_users, avg(feature_adoption_rate) AS avg_adoption_rate,
    avg(license_utilization) AS avg_license_util FROM usage_daily GROUP BY 1
), f AS (
  SELECT customer_id, avg(nps_score) AS avg_nps, avg(satisfaction_score) AS avg_rating FROM feedback GROUP BY 1
)
SELECT a.customer_id,
  coalesce(a.contract_value, 0.0) AS contract_value,
  CAST(coalesce(t.ticket_count, 0) AS BIGINT) AS ticket_count,
  coalesce(t.avg_resolution_time, 0.0) AS avg_resolution_time,
  coalesce(t.avg_satisfaction, 0.0) AS avg_satisfaction,
  CAST(coalesce(c.incident_count, 0) AS BIGINT) AS incident_count,
  coalesce(c.avg_severity, 0.0) AS avg_severity,
  coalesce(u.avg_daily_users, 0.0) AS avg_daily_users,
  coalesce(u.avg_adoption_rate, 0.0) AS avg_adoption_rate,
  coalesce(u.avg_license_util, 0.0) AS avg_license_util,
  coalesce(f.avg_nps, 0.0) AS avg_nps,
  coalesce(f.avg_rating, 0.0) AS avg_rating,
  CAST(coalesce(a.contract_end_date <= DATE '2026-04-01', false) AS INTEGER) AS renewal_soon,
  CAST(coalesce(a.contract_end_date <= DATE '2026-01-01', false) AS INTEGER) AS churned
FROM accounts a
LEFT JOIN t USING (customer_id) LEFT JOIN c USING (customer_id)
LEFT JOIN u USING (customer_id) LEFT JOIN f USING (customer_id)
