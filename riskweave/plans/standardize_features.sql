-- Z-scores of the twelve churn features with the population deviation over all accounts.
WITH f AS (SELECT * FROM @churn_features),
s AS (SELECT
  avg(contract_value) AS m_contract_value, stddev_pop(contract_value) AS s_contract_value,
  avg(ticket_count) AS m_ticket_count, stddev_pop(ticket_count) AS s_ticket_count,
  avg(avg_resolution_time) AS m_avg_resolution_time, stddev_pop(avg_resolution_time) AS s_avg_resolution_time,
  avg(avg_satisfaction) AS m_avg_satisfaction, stddev_pop(avg_satisfaction) AS s_avg_satisfaction,
  avg(incident_count) AS m_incident_count, stddev_pop(incident_count) AS s_incident_count,
  avg(avg_severity) AS m_avg_severity, stddev_pop(avg_severity) AS s_avg_severity,
  avg(avg_daily_users) AS m_avg_daily_users, stddev_pop(avg_daily_users) AS s_avg_daily_users,
  avg(avg_adoption_rate) AS m_avg_adoption_rate, stddev_pop(avg_adoption_rate) AS s_avg_adoption_rate,
  avg(avg_license_util) AS m_avg_license_util, stddev_pop(avg_license_util) AS s_avg_license_util,
  avg(avg_nps) AS m_avg_nps, stddev_pop(avg_nps) AS s_avg_nps,
  avg(avg_rating) AS m_avg_rating, stddev_pop(avg_rating) AS s_avg_rating,
  avg(renewal_soon) AS m_renewal_soon, stddev_pop(renewal_soon) AS s_renewal_soon
  FROM f)
SELECT customer_id,
  CASE WHEN s_contract_value = 0 THEN 0.0 ELSE (CAST(contract_value AS DOUBLE) - m_contract_value) / s_contract_value END AS contract_value,
  CASE WHEN s_ticket_count = 0 THEN 0.0 ELSE (CAST(ticket_count AS DOUBLE) - m_ticket_count) / s_ticket_count END AS ticket_count,
  CASE WHEN s_avg_resolution_time = 0 THEN 0.0 ELSE (CAST(avg_resolution_time AS DOUBLE) - m_avg_resolution_time) / s_avg_resolution_time END AS avg_resolution_time,
  CASE WHEN s_avg_satisfaction = 0 THEN 0.0 ELSE (CAST(avg_satisfaction AS DOUBLE) - m_avg_satisfaction) / s_avg_satisfaction END AS avg_satisfaction,
  CASE WHEN s_incident_count = 0 THEN 0.0 ELSE (CAST(incident_count AS DOUBLE) - m_incident_count) / s_incident_count END AS incident_count,
  CASE WHEN s_avg_severity = 0 THEN 0.0 ELSE (CAST(avg_severity AS DOUBLE) - m_avg_severity) / s_avg_severity END AS avg_severity,
  CASE WHEN s_avg_daily_users = 0 THEN 0.0 ELSE (CAST(avg_daily_users AS DOUBLE) - m_avg_daily_users) / s_avg_daily_users END AS avg_daily_users,
  CASE WHEN s_avg_adoption_rate = 0 THEN 0.0 ELSE (CAST(avg_adoption_rate AS DOUBLE) - m_avg_adoption_rate) / s_avg_adoption_rate END AS avg_adoption_rate,
  CASE WHEN s_avg_license_util = 0 THEN 0.0 ELSE (CAST(avg_license_util AS DOUBLE) - m_avg_license_util) / s_avg_license_util END AS avg_license_util,
  CASE WHEN s_avg_nps = 0 THEN 0.0 ELSE (CAST(avg_nps AS DOUBLE) - m_avg_nps) / s_avg_nps END AS avg_nps,
  CASE WHEN s_avg_rating = 0 THEN 0.0 ELSE (CAST(avg_rating AS DOUBLE) - m_avg_rating) / s_avg_rating END AS avg_rating,
  CASE WHEN s_renewal_soon = 0 THEN 0.0 ELSE (CAST(renewal_soon AS DOUBLE) - m_renewal_soon) / s_renewal_soon END AS renewal_soon,
  churned
FROM f CROSS JOIN s
