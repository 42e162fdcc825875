-- Frequency, mean gap and first/last time of each within-hour attack transition per customer.
SELECT customer_id, attack_sequence, count(*) AS sequence_count, avg(minutes_since_prev) AS avg_time_between,
  min(incident_timestamp) AS first_occurrence, max(incident_timestamp) AS last_occurrence
FROM @attack_chains
WHERE attack_sequence IS NOT NULL
GROUP BY customer_id, attack_sequence
