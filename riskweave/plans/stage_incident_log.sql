-- Staged security log: renamed, typed, placeholders nulled, classifications derived.
SELECT * EXCLUDE (attack_signature),
  CAST(CASE severity_level WHEN 'Critical' THEN 4 WHEN 'High' THEN 3 WHEN 'Medium' THEN 2
       WHEN 'Low' THEN 1 ELSE 0 END AS INTEGER) AS severity_score,
  CASE action_taken WHEN 'Blocked' THEN 'Prevented' WHEN 'Logged' THEN 'Detected'
       WHEN 'Ignored' THEN 'Ignored' ELSE 'Unknown' END AS response_category,
  coalesce(malware_indicators = 'IoC Detected', false) AS has_malware_indicators,
  coalesce(alerts_warnings = 'Alert Triggered', false) AS alert_triggered,
  CASE WHEN starts_with(source_ip, '10.') OR starts_with(source_ip, '192.168.')
            OR starts_with(source_ip, '172.') THEN 'Internal' ELSE 'External' END AS ip_classification,
  CASE WHEN contains(geo_location, 'China') OR contains(geo_location, 'Russia')
            OR contains(geo_location, 'North Korea') THEN 'High Risk Geography'
       WHEN contains(geo_location, 'US') OR contains(geo_location, 'UK')
            OR contains(geo_location, 'Canada') THEN 'Low Risk Geography'
       ELSE 'Medium Risk Geography' END AS geo_risk_level,
  CASE WHEN dest_port IN (22, 23, 3389, 5900) THEN 'Remote Access'
       WHEN dest_port IN (80, 443, 8080, 8443) THEN 'Web Services'
       WHEN dest_port IN (21, 22, 25, 53, 110, 143) THEN 'Standard Services'
       WHEN dest_port > 1024 THEN 'High Port'
       ELSE 'System Port' END AS port_category,
  CASE WHEN attack_signature = 'Known Pattern A' AND malware_indicators = 'IoC Detected' THEN 'Advanced'
       WHEN attack_signature = 'Known Pattern B' THEN 'Intermediate'
       ELSE 'Basic' END AS attack_sophistication
FROM (
  SELECT
    incident_id,
    CASE WHEN customer_id IN ('', 'NULL') THEN NULL ELSE customer_id END AS customer_id,
    event_timestamp AS incident_timestamp,
    CASE WHEN source_ip_address IN ('', 'NULL') THEN NULL ELSE source_ip_address END AS source_ip,
    CASE WHEN destination_ip_address IN ('', 'NULL') THEN NULL ELSE destination_ip_address END AS dest_ip,
    source_port,
    destination_port AS dest_port,
    CASE WHEN protocol IN ('', 'NULL') THEN NULL ELSE protocol END AS protocol,
    CASE WHEN attack_type IN ('', 'NULL') THEN NULL ELSE attack_type END AS attack_type,
    CASE WHEN severity_level IN ('', 'NULL') THEN NULL ELSE severity_level END AS severity_level,
    CASE WHEN action_taken IN ('', 'NULL') THEN NULL ELSE action_taken END AS action_taken,
    CASE WHEN malware_indicators IN ('', 'NULL') THEN NULL ELSE malware_indicators END AS malware_indicators,
    anomaly_scores AS anomaly_score,
    CASE WHEN alerts_warnings IN ('', 'NULL') THEN NULL ELSE alerts_warnings END AS alerts_warnings,
    CASE WHEN log_source IN ('', 'NULL') THEN NULL ELSE log_source END AS log_source,
    CASE WHEN network_segment IN ('', 'NULL') THEN NULL ELSE network_segment END AS network_segment,
    CASE WHEN geo_location_data IN ('', 'NULL') THEN NULL ELSE geo_location_data END AS geo_location,
    CASE WHEN attack_signature IN ('', 'NULL') THEN NULL ELSE attack_signature END AS attack_signature
  FROM security_events
) raw_log
