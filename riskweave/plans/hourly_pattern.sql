-- Incident profile by hour of day.
SELECT hour_of_day, CAST(sum(n) AS BIGINT) AS total_incidents,
  round(round(avg(mean_severity), 9) * 100) / 100 AS avg_hourly_severity,
  count(DISTINCT customer_id) AS customers_affected,
  CAST(sum(CASE WHEN attack_type = 'Malware' THEN n ELSE 0 END) AS BIGINT) AS malware_incidents,
  CAST(sum(CASE WHEN attack_type = 'DDoS' THEN n ELSE 0 END) AS BIGINT) AS ddos_incidents,
  CAST(sum(CASE WHEN attack_type = 'Intrusion' THEN n ELSE 0 END) AS BIGINT) AS intrusion_incidents
FROM @seasonal_base
GROUP BY hour_of_day
