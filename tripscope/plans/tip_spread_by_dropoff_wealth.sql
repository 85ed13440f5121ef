-- requires: integrated_trips, dominant_wealth_by_borough
SELECT b.dominant_wealth AS dropoff_wealth, i.weather_severity, count(*) AS n_trips,
       CAST(round(CAST(avg(100 * i.tip_amount / i.fare_amount) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_tip_percentage,
       CAST(round(CAST(stddev_samp(100 * i.tip_amount / i.fare_amount) AS DECIMAL(38,9)), 2) AS DOUBLE) AS tip_pct_stddev
FROM integrated_trips i JOIN dominant_wealth_by_borough b ON i.dropoff_borough = b.borough
WHERE i.fare_amount > 0
GROUP BY 1, 2 ORDER BY 1, 2
