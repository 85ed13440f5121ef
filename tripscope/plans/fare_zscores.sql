WITH s AS (SELECT avg(fare_amount) AS m, stddev_samp(fare_amount) AS sd FROM taxi_trips)
SELECT fare_amount, (fare_amount - s.m) / nullif(s.sd, 0) AS fare_z
FROM taxi_trips, s
