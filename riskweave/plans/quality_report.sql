-- All four data-quality checks of the security log.
SELECT * FROM @check_freshness
UNION ALL SELECT * FROM @check_required_fields
UNION ALL SELECT * FROM @check_anomaly_range
UNION ALL SELECT * FROM @check_duplicates
