-- requires: integrated_trips
SELECT pickup_wealth, weather_severity,
       CAST(round(CAST(avg(fare_amount / duration_min) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_fare_per_minute,
       CAST(round(CAST(avg(duration_min) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_duration_min
FROM integrated_trips WHERE pickup_wealth IS NOT NULL AND duration_min > 0
GROUP BY 1, 2 ORDER BY 1, 2
