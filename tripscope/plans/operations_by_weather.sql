-- requires: integrated_trips
SELECT weather_severity, count(*) AS total_trips,
       CAST(round(CAST(avg(duration_min) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_duration_min,
       CAST(round(CAST(avg(trip_distance / (duration_min / 60)) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_speed_mph
FROM integrated_trips WHERE duration_min > 0
GROUP BY 1 ORDER BY 1
