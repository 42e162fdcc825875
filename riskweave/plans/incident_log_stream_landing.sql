-- The stream-landed security log: exactly the rows of the batch landing.
SELECT *, CAST(incident_timestamp AS DATE) AS incident_date FROM @stage_incident_log
