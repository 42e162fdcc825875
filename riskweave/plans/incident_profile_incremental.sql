-- The incrementally refreshed profile equals the profile over the whole log.
SELECT * FROM @incident_profile
