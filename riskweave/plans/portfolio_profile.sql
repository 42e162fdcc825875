-- The customer-profile metrics for the whole portfolio.
SELECT
  (SELECT avg(nps_score) FROM @customer_profile) AS sentiment,
  (SELECT avg(security_incidents_count) FROM @customer_profile) AS incident_volume,
  (SELECT avg(health_score) FROM @customer_profile) AS health_score,
  (SELECT avg(resolution_time_hours) FROM tickets) AS ticket_resolution_time,
  (SELECT avg(support_tickets_count) FROM @customer_profile) AS backlog,
  (SELECT avg(resolution_hours) FROM @stage_incident_cases) AS incident_resolution_hours,
  (SELECT CAST(100.0 * count(*) FILTER (WHERE worked_within_sla) / nullif(count(worked_within_sla), 0) AS DOUBLE)
     FROM @stage_incident_cases) AS sla_adherence_pct
