-- One-row executive summary of health, revenue at risk, support, security operations and usage.
WITH h AS (SELECT * FROM @health_score),
s AS (
  SELECT count(*) AS total_customers, avg(customer_health_score) AS avg_health_score,
    count(*) FILTER (WHERE health_category = 'At Risk') AS at_risk_customers,
    count(*) FILTER (WHERE health_category = 'Champion') AS champion_customers,
    coalesce(sum(CAST(monthly_recurring_revenue AS DOUBLE)) FILTER (WHERE health_category = 'At Risk'), 0) AS revenue_at_risk,
    sum(CAST(monthly_recurring_revenue AS DOUBLE)) AS total_mrr
  FROM h
), t AS (
  SELECT avg(resolution_time_hours) AS avg_resolution_time,
    100.0 * count(*) FILTER (WHERE escalated) / nullif(count(*), 0) AS escalation_rate_pct,
    avg(satisfaction_score) AS avg_satisfaction FROM tickets
), c AS (
  SELECT avg(mean_time_to_detect_minutes) AS avg_detection_time, avg(mean_time_to_respond_minutes) AS avg_response_time,
    100.0 * count(*) FILTER (WHERE false_positive) / nullif(count(*), 0) AS false_positive_rate_pct FROM incidents
), u AS (
  SELECT avg(feature_adoption_score) AS avg_feature_adoption, avg(license_utilization_pct) AS avg_license_utilization
  FROM product_usage
)
SELECT total_customers, avg_health_score, at_risk_customers, champion_customers,
  100.0 * at_risk_customers / nullif(total_customers, 0) AS at_risk_pct,
  100.0 * champion_customers / nullif(total_customers, 0) AS champion_pct,
  revenue_at_risk, 100.0 * revenue_at_risk / nullif(total_mrr, 0) AS revenue_at_risk_pct,
  avg_resolution_time, CAST(escalation_rate_pct AS DOUBLE) AS escalation_rate_pct, avg_satisfaction,
  avg_detection_time, avg_response_time, CAST(false_positive_rate_pct AS DOUBLE) AS false_positive_rate_pct,
  avg_feature_adoption, avg_license_utilization
FROM s, t, c, u
