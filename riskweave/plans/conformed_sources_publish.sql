WITH ids AS (
  SELECT 'contract_events' AS table_name, customer_id AS id FROM contract_events
  UNION ALL SELECT 'feedback', customer_id FROM feedback
  UNION ALL SELECT 'incidents', customer_id FROM incidents
  UNION ALL SELECT 'product_usage', customer_id FROM product_usage
  UNION ALL SELECT 'security_events', customer_id FROM security_events
  UNION ALL SELECT 'tickets', customer_id FROM tickets
  UNION ALL SELECT 'usage_daily', customer_id FROM usage_daily
), cleaned AS (
  SELECT *, translate(trim(id, chr(32) || chr(9)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS c FROM ids
), judged AS (
  SELECT table_name, coalesce(id IN (SELECT customer_id FROM accounts), false) AS exact,
         coalesce(CASE WHEN regexp_full_match(c, 'CUST[0-9]{1,9}') THEN 'CUST_' || lpad(substr(c, 5), 9, '0') ELSE c END
                  IN (SELECT customer_id FROM accounts), false) AS repairable
  FROM cleaned
)
SELECT table_name, count(*) AS row_count, count(*) FILTER (exact) AS exact_rows,
       count(*) FILTER (repairable AND NOT exact) AS repaired_rows,
       count(*) FILTER (NOT repairable AND NOT exact) AS unmatched_rows
FROM judged GROUP BY table_name
