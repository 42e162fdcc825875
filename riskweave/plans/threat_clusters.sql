-- Rule-based threat segment and composite risk score from min-max scaled features.
WITH f AS (SELECT * FROM @threat_features),
b AS (
  SELECT min(incident_count) AS n0, max(incident_count) AS n1, min(avg_severity) AS s0, max(avg_severity) AS s1,
    min(avg_anomaly) AS a0, max(avg_anomaly) AS a1, min(advanced_attacks) AS d0, max(advanced_attacks) AS d1
  FROM f
), s AS (
  SELECT f.*,
    (incident_count - n0)::DOUBLE / nullif(n1 - n0, 0) AS n,
    (avg_severity - s0) / nullif(s1 - s0, 0) AS s,
    (avg_anomaly - a0) / nullif(a1 - a0, 0) AS a,
    (advanced_attacks - d0)::DOUBLE / nullif(d1 - d0, 0) AS d
  FROM f CROSS JOIN b
)
SELECT customer_id, incident_count,
  round(round(avg_severity, 9) * 100) / 100 AS avg_severity,
  round(round(avg_anomaly, 9) * 100) / 100 AS avg_anomaly,
  attack_variety,
  round(round(prevention_rate * 100, 9) * 100) / 100 AS prevention_rate_pct,
  advanced_attacks, high_risk_geo_attacks,
  CASE WHEN n >= 0.8 AND s >= 0.7 THEN 'High Volume High Severity'
       WHEN n >= 0.8 AND s < 0.7 THEN 'High Volume Low Severity'
       WHEN n < 0.8 AND s >= 0.7 THEN 'Low Volume High Severity'
       WHEN d >= 0.5 THEN 'Advanced Threat Targets'
       WHEN prevention_rate <= 0.3 THEN 'Poor Defense'
       WHEN prevention_rate >= 0.8 THEN 'Strong Defense'
       ELSE 'Standard Profile' END AS customer_cluster,
  round(round(100 * (0.3 * n + 0.3 * s + 0.2 * a + 0.2 * d), 9) * 100) / 100 AS composite_risk_score
FROM s
