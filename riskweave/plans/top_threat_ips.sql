-- The twenty busiest source addresses with reach, first-seen attack order and severity counts.
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY source_ip ORDER BY incident_timestamp NULLS LAST, incident_id) AS seq
  FROM @stage_incident_log WHERE source_ip IS NOT NULL
), top AS (
  SELECT source_ip, count(*) AS incidents, count(DISTINCT customer_id) AS customers
  FROM e GROUP BY 1 ORDER BY incidents DESC, source_ip LIMIT 20
), types AS (
  SELECT source_ip, list(attack_type ORDER BY first_seq) AS attack_types
  FROM (SELECT source_ip, attack_type, min(seq) AS first_seq FROM e WHERE attack_type IS NOT NULL GROUP BY 1, 2)
  GROUP BY 1
), sev AS (
  SELECT source_ip, map(list(severity_level ORDER BY severity_level), list(n ORDER BY severity_level)) AS severity_counts
  FROM (SELECT source_ip, severity_level, count(*) AS n FROM e WHERE severity_level IS NOT NULL GROUP BY 1, 2)
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY incidents DESC, source_ip) AS INTEGER) AS rank, source_ip, incidents, customers,
  coalesce(attack_types, []) AS attack_types, attack_types[1] AS primary_attack_type,
  coalesce(severity_counts, MAP {}) AS severity_counts,
  CASE WHEN customers >= 3 THEN 'High Risk' WHEN incidents >= 5 THEN 'Suspicious' ELSE 'Low Risk' END AS threat_level
FROM top LEFT JOIN types USING (source_ip) LEFT JOIN sev USING (source_ip)
