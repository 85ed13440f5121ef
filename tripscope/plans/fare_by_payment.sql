SELECT payment_type, count(*) AS trips,
       CAST(round(CAST(avg(fare_amount) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_fare
FROM taxi_trips GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
