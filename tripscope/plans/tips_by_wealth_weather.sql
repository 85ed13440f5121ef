-- requires: integrated_trips
SELECT pickup_wealth, weather_severity,
       CAST(round(CAST(avg(tip_amount / fare_amount) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_tip_percentage
FROM integrated_trips WHERE pickup_wealth IS NOT NULL AND fare_amount > 0
GROUP BY 1, 2 ORDER BY 1, 2
