-- First five high-risk accounts by id with revenue and risk reasons.
SELECT customer_id, mrr,
  list_filter([CASE WHEN support_tickets_count > 10 THEN 'High support volume' END,
               CASE WHEN security_incidents_count > 5 THEN 'Multiple security incidents' END,
               CASE WHEN nps_score < 6 THEN 'Low satisfaction' END], lambda x: x IS NOT NULL) AS risk_factors
FROM @customer_profile
WHERE risk_score = 'high'
ORDER BY customer_id LIMIT 5
