-- Incident profile by quarter with growth over the previous quarter present.
WITH q AS (
  SELECT quarter, CAST(sum(n) AS BIGINT) AS total_incidents, avg(mean_severity) AS raw_sev,
    count(DISTINCT customer_id) AS customers_affected
  FROM @seasonal_base GROUP BY quarter
), l AS (SELECT *, lag(total_incidents) OVER (ORDER BY quarter) AS prev_quarter_incidents FROM q)
SELECT quarter, total_incidents, round(round(raw_sev, 9) * 100) / 100 AS avg_quarterly_severity, customers_affected,
  prev_quarter_incidents,
  round(round(100 * (total_incidents - prev_quarter_incidents)::DOUBLE / nullif(prev_quarter_incidents, 0), 9) * 100) / 100
    AS qoq_growth_pct
FROM l
