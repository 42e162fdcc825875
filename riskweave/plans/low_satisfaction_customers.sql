-- The five accounts with the lowest NPS at or below 5 (missing NPS counts as 0).
SELECT customer_id, CAST(coalesce(nps_score, 0) AS INTEGER) AS nps, likelihood_to_renew AS renewal_likelihood,
  support_tickets_count AS support_tickets, security_incidents_count AS security_incidents
FROM @customer_profile
WHERE coalesce(nps_score, 0) <= 5
ORDER BY nps, customer_id LIMIT 5
