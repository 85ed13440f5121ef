-- requires: clean_weather
SELECT * FROM (
  SELECT 'taxi_zones' AS table_name, LocationID AS key_value, count(*) AS occurrences,
         count(DISTINCT (LocationID, Borough, Zone, service_zone)) AS distinct_rows
  FROM taxi_zones GROUP BY 2 HAVING count(*) > 1
  UNION ALL
  SELECT 'weather', strftime(date, '%Y-%m-%d') || 'T' || lpad(CAST(hour AS VARCHAR), 2, '0'), count(*),
         count(DISTINCT (time, temperature, precipitation, wind_speed, weather_severity, parsed_time, date, hour))
  FROM clean_weather WHERE date IS NOT NULL AND hour IS NOT NULL GROUP BY 2 HAVING count(*) > 1
) ORDER BY 1, 2
