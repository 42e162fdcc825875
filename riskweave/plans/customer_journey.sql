WITH events AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(customer_id, 'CUST[0-9]{1,9}')
                         THEN 'CUST_' || lpad(substr(customer_id, 5), 9, '0') ELSE customer_id END AS customer_id)
  FROM contract_events
), latest AS (
  SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_date DESC, event_id DESC) = 1
)
SELECT a.customer_id,
       (SELECT count(*) FROM events e WHERE e.customer_id = a.customer_id) AS contract_events,
       (SELECT count(*) FROM events e WHERE e.customer_id = a.customer_id AND impact_on_health = 'Positive') AS positive_events,
       (SELECT count(*) FROM events e WHERE e.customer_id = a.customer_id AND impact_on_health = 'Negative') AS negative_events,
       coalesce((SELECT sum(revenue_impact) FROM events e WHERE e.customer_id = a.customer_id AND revenue_impact > 0), 0) AS expansion_revenue,
       coalesce((SELECT sum(revenue_impact) FROM events e WHERE e.customer_id = a.customer_id AND revenue_impact < 0), 0) AS lost_revenue,
       l.event_type AS latest_event_type, l.event_date AS latest_event_date, p.likelihood_to_renew,
       CASE p.likelihood_to_renew WHEN 'High' THEN 'Low Risk' WHEN 'Medium' THEN 'Medium Risk' WHEN 'Low' THEN 'High Risk' END AS renewal_risk,
       a.contract_end_date - DATE '2026-01-01' AS days_to_contract_end
FROM accounts a LEFT JOIN latest l ON l.customer_id = a.customer_id JOIN @customer_profile p ON p.customer_id = a.customer_id
