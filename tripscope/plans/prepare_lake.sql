-- requires: clean_trips, clean_weather, clean_housing
SELECT 'cleaned_trips' AS table_name, (SELECT count(*) FROM clean_trips) AS rows_written
UNION ALL SELECT 'cleaned_weather', (SELECT count(*) FROM clean_weather)
UNION ALL SELECT 'cleaned_housing', (SELECT count(*) FROM clean_housing)
UNION ALL SELECT 'cleaned_zones', (SELECT count(*) FROM taxi_zones)
