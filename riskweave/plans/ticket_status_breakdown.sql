-- Tickets resolved, escalated and pending (all minus resolved).
SELECT 'Resolved' AS bucket, count(*) FILTER (WHERE status = 'Resolved') AS tickets FROM tickets
UNION ALL SELECT 'Escalated', count(*) FILTER (WHERE escalated) FROM tickets
UNION ALL SELECT 'Pending', count(*) - count(*) FILTER (WHERE status = 'Resolved') FROM tickets
