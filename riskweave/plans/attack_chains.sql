-- Every event with the customer's previous and next attack and the gaps in minutes.
WITH e AS (
  SELECT customer_id, incident_id, incident_timestamp, attack_type, severity_level, source_ip, network_segment,
    lag(attack_type) OVER w AS prev_attack_type,
    lead(attack_type) OVER w AS next_attack_type,
    lag(incident_timestamp) OVER w AS prev_ts,
    lead(incident_timestamp) OVER w AS next_ts
  FROM @stage_incident_log
  WHERE customer_id IS NOT NULL AND incident_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY incident_timestamp, incident_id)
), g AS (
  SELECT *,
    CAST(epoch_us(incident_timestamp) - epoch_us(prev_ts) AS DOUBLE) / 60000000 AS minutes_since_prev,
    CAST(epoch_us(next_ts) - epoch_us(incident_timestamp) AS DOUBLE) / 60000000 AS minutes_to_next
  FROM e
)
SELECT customer_id, incident_id, incident_timestamp, attack_type, severity_level, source_ip, network_segment,
  prev_attack_type, next_attack_type, minutes_since_prev, minutes_to_next,
  CASE WHEN prev_ts IS NOT NULL AND minutes_since_prev <= 60
       THEN coalesce(prev_attack_type, '') || ' -> ' || coalesce(attack_type, '') END AS attack_sequence
FROM g
