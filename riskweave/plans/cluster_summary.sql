-- Size, mean profile, priority and advice per threat segment.
SELECT customer_cluster,
  count(*) AS customers_in_cluster,
  round(round(avg(incident_count), 9) * 10) / 10 AS avg_incidents,
  round(round(avg(avg_severity), 9) * 100) / 100 AS cluster_avg_severity,
  round(round(avg(avg_anomaly), 9) * 100) / 100 AS cluster_avg_anomaly,
  round(round(avg(prevention_rate_pct), 9) * 100) / 100 AS cluster_avg_prevention_rate,
  round(round(avg(composite_risk_score), 9) * 100) / 100 AS cluster_avg_risk_score,
  CASE customer_cluster
    WHEN 'High Volume High Severity' THEN 'Critical - Immediate attention required'
    WHEN 'Advanced Threat Targets' THEN 'High - Enhanced monitoring needed'
    WHEN 'Poor Defense' THEN 'High - Security improvements needed'
    WHEN 'Low Volume High Severity' THEN 'Medium - Monitor for escalation'
    WHEN 'Strong Defense' THEN 'Low - Maintain current posture'
    ELSE 'Medium - Standard monitoring' END AS cluster_priority,
  CASE customer_cluster
    WHEN 'High Volume High Severity' THEN 'Open a response case today and block the most active sources at the perimeter'
    WHEN 'Advanced Threat Targets' THEN 'Search recent logs for follow-up activity and tune detection to the signatures seen'
    WHEN 'Poor Defense' THEN 'Find out why so many events were not blocked and tighten those firewall rules'
    WHEN 'Low Volume High Severity' THEN 'Trace each severe event to its entry point and close it'
    WHEN 'Strong Defense' THEN 'Keep the present rules and look again next quarter'
    ELSE 'No special step; the daily report is enough' END AS recommended_actions
FROM @threat_clusters
GROUP BY customer_cluster
