SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       CAST(round(CAST(avg(100.0 * tip_amount / fare_amount) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_tip_pct,
       count(*) AS n_trips
FROM taxi_trips WHERE fare_amount > 0 AND payment_type = 1 GROUP BY 1 ORDER BY 1 NULLS FIRST
