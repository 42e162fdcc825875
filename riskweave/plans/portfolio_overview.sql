-- Eleven portfolio totals of the web overview.
SELECT
  (SELECT count(*) FROM accounts) AS total_customers,
  (SELECT count(*) FILTER (WHERE risk_score = 'high') FROM accounts) AS high_risk_customers,
  (SELECT CAST(sum(monthly_recurring_revenue) AS DECIMAL(20,2)) FROM accounts) AS total_mrr,
  (SELECT count(*) FILTER (WHERE status = 'Resolved') FROM tickets) AS resolved_tickets,
  (SELECT count(*) FROM tickets) AS total_tickets,
  (SELECT coalesce(avg(resolution_time_hours), 0.0) FROM tickets) AS avg_resolution_time,
  (SELECT count(*) FILTER (WHERE escalated) FROM tickets) AS escalated_tickets,
  (SELECT count(*) FILTER (WHERE severity = 'Critical') FROM @stage_incident_cases) AS critical_incidents,
  (SELECT count(*) FROM @stage_incident_cases) AS total_incidents,
  (SELECT coalesce(avg(nps_score), 0.0) FROM feedback) AS avg_nps,
  (SELECT count(*) FILTER (WHERE likelihood_to_renew = 'High') FROM feedback) AS high_renewal
