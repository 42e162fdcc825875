-- Busiest hour, weekday and month; ties go to the lowest number.
SELECT * FROM (
  SELECT 'Hourly' AS time_dimension, CAST(hour_of_day AS VARCHAR) AS peak_time, total_incidents AS peak_incidents,
    'Peak attack hour' AS description
  FROM @hourly_pattern ORDER BY total_incidents DESC, hour_of_day LIMIT 1)
UNION ALL SELECT * FROM (
  SELECT 'Daily', day_name, total_incidents, 'Peak attack day'
  FROM @weekday_pattern ORDER BY total_incidents DESC, day_of_week LIMIT 1)
UNION ALL SELECT * FROM (
  SELECT 'Monthly', month_name, total_incidents, 'Peak attack month'
  FROM @monthly_pattern ORDER BY total_incidents DESC, month_of_year LIMIT 1)
