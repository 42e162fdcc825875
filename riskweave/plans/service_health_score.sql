-- Five-part service health score per account.
WITH t AS (
  SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE escalated) AS esc, avg(resolution_time_hours) AS hrs
  FROM tickets GROUP BY 1
), c AS (SELECT customer_id, count(*) AS vol FROM incidents GROUP BY 1),
s AS (SELECT customer_id, avg(nps_score) AS sentiment FROM feedback GROUP BY 1),
j AS (
  SELECT a.customer_id, a.company_name,
    CAST(coalesce(t.n, 0) AS DOUBLE) AS n, CAST(coalesce(t.esc, 0) AS DOUBLE) AS esc,
    coalesce(t.hrs, 0.0) AS hrs, CAST(coalesce(c.vol, 0) AS DOUBLE) AS vol, coalesce(s.sentiment, 0.0) AS sentiment
  FROM accounts a LEFT JOIN t USING (customer_id) LEFT JOIN c USING (customer_id) LEFT JOIN s USING (customer_id)
)
SELECT customer_id, company_name,
  least(100.0, greatest(0.0,
    0.20 * (5.0 * (sentiment + 10.0))
    + 0.15 * greatest(0.0, 100.0 - 10.0 * vol)
    + 0.20 * greatest(0.0, 100.0 - 2.0 * hrs)
    + 0.15 * greatest(0.0, 100.0 - 5.0 * (n - esc))
    + 0.30 * coalesce(100.0 - 100.0 * esc / nullif(n, 0), 0.0))) AS comprehensive_health_score
FROM j
