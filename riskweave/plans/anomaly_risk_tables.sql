-- Anomaly risk per account from High-severity events and mean anomaly score.
WITH e AS (
  SELECT customer_id, count(*) AS total_incidents, count(*) FILTER (WHERE severity = 'High') AS high_incidents,
    CAST(avg(anomaly_score) AS DOUBLE) AS avg_anomaly_score,
    count(*) FILTER (WHERE malware_indicators = 'IoC Detected') AS malware_detections
  FROM @stage_incident_slim GROUP BY 1
)
SELECT s.customer_id, s.customer_name, s.mrr,
  CAST(coalesce(e.total_incidents, 0) AS BIGINT) AS total_incidents,
  CAST(coalesce(e.high_incidents, 0) AS BIGINT) AS high_incidents,
  e.avg_anomaly_score,
  CAST(coalesce(e.malware_detections, 0) AS BIGINT) AS malware_detections,
  CASE WHEN coalesce(e.high_incidents, 0) > 2 OR e.avg_anomaly_score > 70 THEN 'High Risk'
       WHEN coalesce(e.high_incidents, 0) > 0 OR e.avg_anomaly_score > 40 THEN 'Medium Risk'
       ELSE 'Low Risk' END AS risk_level
FROM @stage_customers s LEFT JOIN e USING (customer_id)
