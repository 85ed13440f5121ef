-- requires: integrated_trips
SELECT pickup_wealth, weather_severity, count(*) AS trip_count
FROM integrated_trips WHERE pickup_wealth IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
