-- Usable raw trips with duration and the (date, nearest hour) weather slot.
WITH t AS (
  SELECT *,
         (floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60.0 AS duration_min
  FROM taxi_trips
)
SELECT *,
       CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(tpep_pickup_datetime) + CASE WHEN minute(tpep_pickup_datetime) >= 30 THEN 1 ELSE 0 END AS INTEGER) AS pickup_hour
FROM t
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND fare_amount > 0 AND trip_distance > 0
  AND duration_min > 1 AND duration_min < 180
