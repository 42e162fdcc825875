-- Console operations summary over accounts, tickets, staged incident cases and surveys.
WITH a AS (
  SELECT count(*) AS total_customers, count(*) FILTER (WHERE risk_score = 'high') AS high_risk_customers,
    CAST(sum(monthly_recurring_revenue) AS DECIMAL(20,2)) AS total_mrr FROM accounts
), t AS (
  SELECT count(*) AS total_tickets, count(*) FILTER (WHERE status = 'Resolved') AS resolved_tickets,
    sum(resolution_time_hours) FILTER (WHERE status = 'Resolved') AS rh,
    count(*) FILTER (WHERE escalated) AS escalated_tickets FROM tickets
), c AS (
  SELECT count(*) AS total_incidents, count(*) FILTER (WHERE severity = 'Critical') AS critical_incidents,
    count(*) FILTER (WHERE false_positive) AS false_positives FROM @stage_incident_cases
), f AS (
  SELECT count(*) AS responses, avg(nps_score) AS avg_nps,
    count(*) FILTER (WHERE likelihood_to_renew = 'High') AS high_renewal FROM feedback
)
SELECT total_customers, high_risk_customers, 100.0 * high_risk_customers / nullif(total_customers, 0) AS high_risk_pct,
  total_mrr, total_tickets, resolved_tickets, 100.0 * resolved_tickets / nullif(total_tickets, 0) AS resolved_pct,
  CASE WHEN resolved_tickets > 0 THEN coalesce(rh, 0.0) / resolved_tickets END AS avg_resolution_hours,
  escalated_tickets, 100.0 * escalated_tickets / nullif(total_tickets, 0) AS escalated_pct,
  total_incidents, critical_incidents, 100.0 * critical_incidents / nullif(total_incidents, 0) AS critical_pct,
  false_positives, 100.0 * false_positives / nullif(total_incidents, 0) AS false_positive_pct,
  responses, avg_nps, high_renewal, 100.0 * high_renewal / nullif(responses, 0) AS high_renewal_pct,
  responses - high_renewal AS other_renewals
FROM a, t, c, f
