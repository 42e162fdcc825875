-- The five ticket categories with the longest mean resolution time.
SELECT category, coalesce(round(round(avg_h, 9) * 10) / 10, 0.0) AS avg_time, count
FROM (
  SELECT coalesce(category, 'General') AS category, avg(resolution_time_hours) AS avg_h,
    count(resolution_time_hours) AS count
  FROM tickets GROUP BY 1
)
ORDER BY avg_time DESC, category LIMIT 5
