-- Incident profile by month of the year, all years pooled.
SELECT monthname(make_date(2000, month_of_year, 1)) AS month_name,
  month_of_year, CAST(sum(n) AS BIGINT) AS total_incidents,
  round(round(avg(mean_severity), 9) * 100) / 100 AS avg_monthly_severity,
  count(DISTINCT customer_id) AS customers_affected
FROM @seasonal_base
GROUP BY month_of_year
