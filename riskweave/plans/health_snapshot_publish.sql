-- Accounts per health category beside the overall mean health score.
SELECT health_category, count(*) AS customers,
  (SELECT round(round(avg(customer_health_score), 9) * 100) / 100 FROM @health_score) AS avg_health_score
FROM @health_score GROUP BY health_category
