SELECT passenger_count,
       CAST(round(CAST(avg(fare_amount) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_fare_usd,
       count(*) AS n_trips
FROM taxi_trips GROUP BY 1 ORDER BY 1 NULLS FIRST
