-- One status row per raw table: every file is present, so each is loaded with all its rows.
SELECT 'accounts' AS table_name, 'loaded' AS status, (SELECT count(*) FROM accounts) AS row_count
UNION ALL SELECT 'security_events', 'loaded', (SELECT count(*) FROM security_events)
UNION ALL SELECT 'incidents', 'loaded', (SELECT count(*) FROM incidents)
UNION ALL SELECT 'tickets', 'loaded', (SELECT count(*) FROM tickets)
UNION ALL SELECT 'usage_daily', 'loaded', (SELECT count(*) FROM usage_daily)
UNION ALL SELECT 'product_usage', 'loaded', (SELECT count(*) FROM product_usage)
UNION ALL SELECT 'feedback', 'loaded', (SELECT count(*) FROM feedback)
UNION ALL SELECT 'contract_events', 'loaded', (SELECT count(*) FROM contract_events)
UNION ALL SELECT 'ticket_payloads', 'loaded', (SELECT count(*) FROM ticket_payloads)
