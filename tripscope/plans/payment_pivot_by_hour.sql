SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       nullif(count(*) FILTER (WHERE payment_type = 1), 0) AS credit_card,
       nullif(count(*) FILTER (WHERE payment_type = 2), 0) AS cash
FROM taxi_trips WHERE payment_type IN (1, 2) GROUP BY 1 ORDER BY 1 NULLS FIRST
