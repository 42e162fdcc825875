-- Every day is compared with a calendar of the 28 days before it, empty days included.
WITH daily AS (
  SELECT customer_id, CAST(incident_timestamp AS DATE) AS d, count(*) AS n,
         count(*) FILTER (severity_level = 'Critical') AS critical
  FROM @stage_incident_log WHERE customer_id IS NOT NULL AND incident_timestamp IS NOT NULL GROUP BY 1, 2
), base AS (
  SELECT a.customer_id, a.d, a.n, a.critical, avg(coalesce(b.n, 0)) AS m, stddev_samp(coalesce(b.n, 0)) AS s
  FROM daily a CROSS JOIN range(1, 29) AS r(back)
  LEFT JOIN daily b ON b.customer_id = a.customer_id AND b.d = a.d - CAST(r.back AS INTEGER)
  WHERE a.n >= 5 GROUP BY ALL
)
SELECT customer_id, d AS incident_date, n AS incidents, critical AS critical_incidents,
       m AS baseline_mean, s AS baseline_deviation, round(m + 3 * s, 6) AS threshold
FROM base WHERE n > round(m + 3 * s, 6)
