-- Incident profile by day of the week (Sunday 0).
SELECT ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][day_of_week + 1] AS day_name,
  day_of_week, CAST(sum(n) AS BIGINT) AS total_incidents,
  round(round(avg(mean_severity), 9) * 100) / 100 AS avg_daily_severity,
  count(DISTINCT customer_id) AS customers_affected
FROM @seasonal_base
GROUP BY day_of_week
