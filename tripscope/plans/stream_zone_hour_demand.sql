-- requires: clean_trips
SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS window_start,
       count(*) AS trips, sum(fare_amount) AS fare_total
FROM clean_trips GROUP BY 1, 2
