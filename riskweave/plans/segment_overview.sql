-- Per network segment: events, distinct customers, attack and severity count maps, risk label.
WITH l AS (SELECT * FROM @stage_incident_log WHERE network_segment IS NOT NULL),
tot AS (
  SELECT network_segment, count(*) AS incidents, count(DISTINCT customer_id) AS customers,
    count(*) FILTER (WHERE severity_level = 'Critical') AS crit
  FROM l GROUP BY 1
), atk AS (
  SELECT network_segment, map(list(attack_type ORDER BY attack_type), list(n ORDER BY attack_type)) AS m
  FROM (SELECT network_segment, attack_type, count(*) AS n FROM l WHERE attack_type IS NOT NULL GROUP BY 1, 2)
  GROUP BY 1
), sv AS (
  SELECT network_segment, map(list(severity_level ORDER BY severity_level), list(n ORDER BY severity_level)) AS m
  FROM (SELECT network_segment, severity_level, count(*) AS n FROM l WHERE severity_level IS NOT NULL GROUP BY 1, 2)
  GROUP BY 1
)
SELECT network_segment, incidents, customers, coalesce(atk.m, MAP {}) AS attack_type_counts,
  coalesce(sv.m, MAP {}) AS severity_counts,
  CASE WHEN crit > 0 THEN 'Critical' WHEN incidents > 10 THEN 'High' ELSE 'Medium' END AS risk_level
FROM tot LEFT JOIN atk USING (network_segment) LEFT JOIN sv USING (network_segment)
