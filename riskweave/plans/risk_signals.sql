-- Recent tickets, satisfaction, incidents and usage trend for accounts still under contract.
WITH t AS (
  SELECT customer_id, count(*) AS n, avg(satisfaction_score) AS sat FROM tickets
  WHERE created_date >= DATE '2025-12-02' GROUP BY 1
), c AS (
  SELECT customer_id, count(*) AS n FROM incidents WHERE detection_time >= TIMESTAMP '2025-12-02 00:00:00' GROUP BY 1
), u AS (
  SELECT customer_id,
    avg(daily_active_users) FILTER (WHERE usage_date >= DATE '2025-12-02') AS recent_usage,
    avg(daily_active_users) FILTER (WHERE usage_date >= DATE '2025-10-03' AND usage_date < DATE '2025-12-02')
      AS previous_usage
  FROM usage_daily GROUP BY 1
), b AS (SELECT * FROM @churn_bands)
SELECT a.customer_id, a.company_name AS customer_name, a.contract_value, a.contract_end_date, b.churn_probability,
  CASE WHEN a.contract_end_date > DATE '2026-01-01' THEN CAST(coalesce(t.n, 0) AS BIGINT) END AS recent_tickets,
  CASE WHEN a.contract_end_date > DATE '2026-01-01' THEN t.sat END AS recent_satisfaction,
  CASE WHEN a.contract_end_date > DATE '2026-01-01' THEN CAST(coalesce(c.n, 0) AS BIGINT) END AS recent_incidents,
  CASE WHEN a.contract_end_date > DATE '2026-01-01' THEN u.recent_usage END AS recent_usage,
  CASE WHEN a.contract_end_date > DATE '2026-01-01' THEN u.previous_usage END AS previous_usage,
  CASE WHEN a.contract_end_date > DATE '2026-01-01' AND u.previous_usage <> 0
       THEN (u.recent_usage - u.previous_usage) / u.previous_usage END AS usage_trend
FROM b JOIN accounts a USING (customer_id)
LEFT JOIN t USING (customer_id) LEFT JOIN c USING (customer_id) LEFT JOIN u USING (customer_id)
