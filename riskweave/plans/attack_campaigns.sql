-- Event by event: a gap of over an hour starts a new run of the address.
WITH events AS (
  SELECT DISTINCT incident_id, source_ip, customer_id, incident_timestamp AS t, severity_level, response_category
  FROM @stage_incident_log WHERE source_ip IS NOT NULL AND incident_timestamp IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 60 MINUTES THEN 0 ELSE 1 END AS starts
  FROM events WINDOW w AS (PARTITION BY source_ip ORDER BY t, incident_id)
), runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY source_ip ORDER BY t, incident_id) AS run FROM marked
)
SELECT source_ip, min(t) AS started_at, max(t) AS ended_at, count(*) AS incidents,
       count(DISTINCT customer_id) AS customers_affected,
       count(*) FILTER (severity_level = 'Critical') AS critical_incidents,
       count(*) FILTER (response_category = 'Prevented') AS prevented_incidents
FROM runs GROUP BY source_ip, run HAVING count(DISTINCT customer_id) >= 3
