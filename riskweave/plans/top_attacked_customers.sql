-- The five customers with the most critical events, then the most events.
WITH g AS (
  SELECT customer_id, attack_type, count(*) AS n, count(*) FILTER (WHERE severity_level = 'Critical') AS c
  FROM @stage_incident_log WHERE customer_id IS NOT NULL GROUP BY 1, 2
)
SELECT customer_id, CAST(sum(n) AS BIGINT) AS total, CAST(sum(c) AS BIGINT) AS critical,
  map(list(attack_type ORDER BY attack_type) FILTER (WHERE attack_type IS NOT NULL),
      list(n ORDER BY attack_type) FILTER (WHERE attack_type IS NOT NULL)) AS type_counts
FROM g GROUP BY customer_id
ORDER BY critical DESC, total DESC, customer_id LIMIT 5
