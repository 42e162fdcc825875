-- Alert digest ordered by priority with per-priority and total counts and a subject line.
WITH a AS (SELECT * FROM @generate_alerts),
p AS (SELECT priority, count(*) AS priority_count FROM a GROUP BY 1),
t AS (SELECT count(*) AS total_alerts, count(*) FILTER (WHERE priority = 'CRITICAL') AS critical_alerts FROM a)
SELECT CAST(CASE a.priority WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 3 END AS INTEGER)
    AS priority_rank,
  a.priority, a.type, a.customer_id, a.customer_name, a.message, p.priority_count, t.total_alerts, t.critical_alerts,
  'Customer Risk Alert - ' || CAST(t.total_alerts AS VARCHAR) || ' alerts (' || CAST(t.critical_alerts AS VARCHAR)
    || ' critical)' AS subject
FROM a JOIN p USING (priority) CROSS JOIN t
