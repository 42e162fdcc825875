-- Support tickets with resolution flag and fractional days to resolve.
SELECT *, resolved_date IS NOT NULL AS is_resolved,
  CAST(epoch_us(resolved_date) - epoch_us(CAST(created_date AS TIMESTAMP)) AS DOUBLE) / 86400000000 AS days_to_resolve
FROM tickets
