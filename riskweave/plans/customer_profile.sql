-- Per-account profile behind the web page.
WITH f AS (
  SELECT customer_id, nps_score, likelihood_to_renew FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY feedback_date DESC NULLS LAST,
      nps_score DESC NULLS LAST, likelihood_to_renew DESC NULLS LAST) AS rn
    FROM feedback) WHERE rn = 1
), e AS (
  SELECT customer_id, count(*) AS n FROM @stage_incident_log WHERE customer_id IS NOT NULL GROUP BY 1
), t AS (
  SELECT customer_id, count(*) AS n, avg(resolution_time_hours) AS hrs FROM tickets GROUP BY 1
), c AS (
  SELECT customer_id, avg(resolution_hours) AS hrs,
    100.0 * count(*) FILTER (WHERE worked_within_sla) / nullif(count(worked_within_sla), 0) AS sla
  FROM @stage_incident_cases GROUP BY 1
), h AS (SELECT customer_id, customer_health_score FROM @health_score)
SELECT a.customer_id, a.risk_score, CAST(a.monthly_recurring_revenue AS DECIMAL(10,2)) AS mrr,
  CAST(f.nps_score AS INTEGER) AS nps_score, f.likelihood_to_renew,
  CAST(coalesce(e.n, 0) AS BIGINT) AS security_incidents_count,
  CAST(coalesce(t.n, 0) AS BIGINT) AS support_tickets_count,
  h.customer_health_score AS health_score,
  t.hrs AS avg_ticket_hours,
  c.hrs AS incident_resolution_hours,
  CAST(c.sla AS DOUBLE) AS sla_adherence_pct
FROM accounts a
LEFT JOIN f USING (customer_id) LEFT JOIN e USING (customer_id) LEFT JOIN t USING (customer_id)
LEFT JOIN h USING (customer_id) LEFT JOIN c USING (customer_id)
