-- Objects published by the security mart build with their row counts.
SELECT 'stage_customers' AS object_name, 'view' AS kind, (SELECT count(*) FROM @stage_customers) AS row_count
UNION ALL SELECT 'stage_incident_log', 'view', (SELECT count(*) FROM @stage_incident_log)
UNION ALL SELECT 'incident_profile', 'table', (SELECT count(*) FROM @incident_profile)
UNION ALL SELECT 'daily_incidents', 'table', (SELECT count(*) FROM @daily_incidents)
UNION ALL SELECT 'ip_reputation', 'table', (SELECT count(DISTINCT source_ip) FROM @stage_incident_log)
UNION ALL SELECT 'segment_risk', 'table', (SELECT count(DISTINCT network_segment) FROM @stage_incident_log)
UNION ALL SELECT 'security_kpis', 'table', (SELECT count(*) FROM @security_kpis)
UNION ALL SELECT 'attack_patterns', 'table', (SELECT count(*) FROM @attack_patterns)
UNION ALL SELECT 'cluster_summary', 'table', (SELECT count(*) FROM @cluster_summary)
UNION ALL SELECT 'next_attack_forecast', 'table', (SELECT count(*) FROM @next_attack_forecast)
UNION ALL SELECT 'seasonal_report', 'table', (SELECT count(*) + 1 FROM @hourly_pattern)
UNION ALL SELECT 'resolution_risk', 'table', (SELECT count(*) FROM @resolution_risk_export)
