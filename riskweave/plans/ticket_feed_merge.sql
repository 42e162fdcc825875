-- Each field is looked up by itself: its newest known value, else the stored one.
WITH feed AS (
  SELECT f.*, row_number() OVER (ORDER BY p.fetched_at, f.response_id, f.ticket_index) AS age
  FROM @ticket_api_ingest f JOIN ticket_payloads p USING (response_id) WHERE ticket_id IS NOT NULL
), ids AS (SELECT ticket_id FROM tickets UNION SELECT ticket_id FROM feed),
customer AS (SELECT ticket_id, customer_id AS v FROM feed WHERE customer_id IS NOT NULL QUALIFY age = max(age) OVER (PARTITION BY ticket_id)),
prio AS (SELECT ticket_id, priority AS v FROM feed WHERE priority IS NOT NULL QUALIFY age = max(age) OVER (PARTITION BY ticket_id)),
cat AS (SELECT ticket_id, category AS v FROM feed WHERE category IS NOT NULL QUALIFY age = max(age) OVER (PARTITION BY ticket_id)),
state AS (SELECT ticket_id, status AS v FROM feed WHERE status IS NOT NULL QUALIFY age = max(age) OVER (PARTITION BY ticket_id)),
made AS (SELECT ticket_id, CAST(created_at AS DATE) AS v FROM feed WHERE created_at IS NOT NULL QUALIFY age = max(age) OVER (PARTITION BY ticket_id))
SELECT i.ticket_id, coalesce(customer.v, t.customer_id) AS customer_id, t.ticket_type, coalesce(prio.v, t.priority) AS priority,
       coalesce(cat.v, t.category) AS category, coalesce(state.v, t.status) AS status,
       coalesce(made.v, t.created_date) AS created_date, t.resolved_date, t.resolution_time_hours, t.escalated,
       t.satisfaction_score, t.related_incident_id
FROM ids i LEFT JOIN tickets t ON t.ticket_id = i.ticket_id
LEFT JOIN customer ON customer.ticket_id = i.ticket_id LEFT JOIN prio ON prio.ticket_id = i.ticket_id
LEFT JOIN cat ON cat.ticket_id = i.ticket_id LEFT JOIN state ON state.ticket_id = i.ticket_id
LEFT JOIN made ON made.ticket_id = i.ticket_id
