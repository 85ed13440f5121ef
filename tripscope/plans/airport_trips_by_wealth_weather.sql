-- requires: integrated_trips
SELECT pickup_wealth, weather_severity, count(*) AS airport_trips
FROM integrated_trips WHERE strpos(dropoff_zone, 'Airport') > 0
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
