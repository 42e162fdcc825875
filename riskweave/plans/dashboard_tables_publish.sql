-- Tables published for the web dashboard with their row counts.
SELECT 'portfolio_overview' AS object_name, (SELECT count(*) FROM @portfolio_overview) AS row_count
UNION ALL SELECT 'security_posture', (SELECT count(*) FROM @security_posture)
UNION ALL SELECT 'top_threat_ips', (SELECT count(*) FROM @top_threat_ips)
UNION ALL SELECT 'attack_histograms', (SELECT count(*) FROM @attack_histograms)
UNION ALL SELECT 'segment_overview', (SELECT count(*) FROM @segment_overview)
UNION ALL SELECT 'customer_profile', (SELECT count(*) FROM @customer_profile)
UNION ALL SELECT 'portfolio_profile', (SELECT count(*) FROM @portfolio_profile)
UNION ALL SELECT 'risk_distribution', (SELECT count(*) FROM @risk_distribution)
UNION ALL SELECT 'ticket_status_breakdown', (SELECT count(*) FROM @ticket_status_breakdown)
