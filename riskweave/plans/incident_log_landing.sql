-- The landed security log: staged rows plus their event date.
SELECT *, CAST(incident_timestamp AS DATE) AS incident_date FROM @stage_incident_log
