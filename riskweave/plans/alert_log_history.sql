SELECT CAST(a.logged_at AS DATE) AS alert_date, a.type, a.priority,
       count(*) AS alerts,
       count(DISTINCT a.customer_id) AS customers,
       count(DISTINCT CASE WHEN f.first_date < CAST(a.logged_at AS DATE) THEN a.customer_id END) AS returning_customers,
       count(DISTINCT CASE WHEN f.first_date >= CAST(a.logged_at AS DATE) THEN a.customer_id END) AS new_customers
FROM alert_log a
JOIN (SELECT type, customer_id, min(CAST(logged_at AS DATE)) AS first_date FROM alert_log GROUP BY type, customer_id) f
  ON f.type = a.type AND f.customer_id = a.customer_id
GROUP BY 1, 2, 3
