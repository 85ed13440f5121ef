-- requires: integrated_trips, dominant_wealth_by_borough
SELECT b.dominant_wealth AS dropoff_wealth, i.weather_severity,
       CAST(round(CAST(avg(i.tip_amount / i.fare_amount) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_tip_percentage,
       count(*) AS n_trips
FROM integrated_trips i JOIN dominant_wealth_by_borough b ON i.dropoff_borough = b.borough
WHERE i.fare_amount > 0
GROUP BY 1, 2 ORDER BY 1, 2
