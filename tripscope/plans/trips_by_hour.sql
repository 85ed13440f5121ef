SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS count
FROM taxi_trips GROUP BY 1 ORDER BY 1 NULLS FIRST
