SELECT z.Borough,
       CAST(round(CAST(avg(t.fare_amount) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_fare_usd,
       count(*) AS n_trips
FROM taxi_trips t LEFT JOIN taxi_zones z ON t.PULocationID = TRY_CAST(trim(z.LocationID) AS BIGINT)
GROUP BY 1 ORDER BY 3 DESC, 1 NULLS FIRST
