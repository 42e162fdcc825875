-- Escalation patterns per customer: occurrences, variety means, modal hour and weekday, risk.
WITH grp AS (
  SELECT customer_id, incident_timestamp, attack_type, severity_level, next_attack_type, prev_attack_type,
    minutes_since_prev, minutes_to_next,
    count(DISTINCT attack_type) AS av, count(DISTINCT source_ip) AS iv, count(DISTINCT network_segment) AS sv
  FROM @attack_chains
  GROUP BY ALL
), typed AS (
  SELECT customer_id, av, iv, sv,
    CAST(hour(incident_timestamp) AS INTEGER) AS hr,
    CAST(dayofweek(incident_timestamp) AS INTEGER) AS dw,
    CASE WHEN severity_level = 'Low' AND minutes_to_next <= 30
           THEN 'Potential Escalation'
         WHEN prev_attack_type = 'Intrusion' AND attack_type = 'Malware' AND minutes_since_prev <= 60
           THEN 'Intrusion to Malware'
         WHEN prev_attack_type = 'DDoS' AND attack_type = 'Intrusion' AND minutes_since_prev <= 120
           THEN 'DDoS to Intrusion'
         ELSE 'Isolated' END AS pattern_type
  FROM grp
), hours AS (
  SELECT customer_id, pattern_type, first(hr ORDER BY n DESC, hr ASC) AS most_common_hour
  FROM (SELECT customer_id, pattern_type, hr, count(*) AS n FROM typed GROUP BY ALL) GROUP BY ALL
), days AS (
  SELECT customer_id, pattern_type, first(dw ORDER BY n DESC, dw ASC) AS most_common_day
  FROM (SELECT customer_id, pattern_type, dw, count(*) AS n FROM typed GROUP BY ALL) GROUP BY ALL
), agg AS (
  SELECT customer_id, pattern_type, count(*) AS pattern_occurrences, avg(av) AS avg_attack_variety,
    avg(iv) AS avg_ip_variety, avg(sv) AS avg_segments_affected
  FROM typed GROUP BY ALL
)
SELECT a.customer_id, a.pattern_type, a.pattern_occurrences, a.avg_attack_variety, a.avg_ip_variety,
  a.avg_segments_affected, h.most_common_hour, d.most_common_day,
  CASE WHEN a.pattern_type IN ('Potential Escalation', 'Intrusion to Malware') THEN 'High Risk'
       WHEN a.pattern_type = 'DDoS to Intrusion' THEN 'Medium Risk' ELSE 'Low Risk' END AS pattern_risk_level
FROM agg a
JOIN hours h USING (customer_id, pattern_type)
JOIN days d USING (customer_id, pattern_type)
