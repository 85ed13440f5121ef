-- requires: integrated_trips
SELECT CASE WHEN grouping(pickup_date) = 0 AND grouping(pickup_borough) = 0 THEN 'borough'
            WHEN grouping(pickup_date) = 0 THEN 'date' ELSE 'all' END AS level,
       pickup_date, pickup_borough, count(*) AS trip_count,
       CAST(round(CAST(avg(fare_amount) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_fare
FROM integrated_trips
GROUP BY ROLLUP (pickup_date, pickup_borough)
ORDER BY 2 NULLS LAST, 3 NULLS LAST
