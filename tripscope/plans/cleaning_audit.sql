-- requires: clean_weather
WITH t AS (
  SELECT *,
         (floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60.0 AS m,
         CAST(tpep_pickup_datetime AS DATE) AS d,
         CAST(hour(tpep_pickup_datetime) + CASE WHEN minute(tpep_pickup_datetime) >= 30 THEN 1 ELSE 0 END AS INTEGER) AS h
  FROM taxi_trips
), k AS (
  SELECT *, coalesce(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
                     AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
                     AND fare_amount > 0 AND trip_distance > 0 AND m > 1 AND m < 180, false) AS kept
  FROM t
), slots AS (SELECT DISTINCT date, hour FROM clean_weather),
zk AS (SELECT DISTINCT TRY_CAST(LocationID AS BIGINT) AS z FROM taxi_zones
       WHERE CAST(TRY_CAST(LocationID AS BIGINT) AS VARCHAR) = LocationID),
c AS (
  SELECT count(*) AS raw,
         count(*) FILTER (WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL) AS null_time,
         count(*) FILTER (WHERE PULocationID IS NULL OR DOLocationID IS NULL) AS null_zone,
         count(*) FILTER (WHERE coalesce(fare_amount <= 0, true)) AS fare_not_positive,
         count(*) FILTER (WHERE coalesce(trip_distance <= 0, true)) AS distance_not_positive,
         count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
                          AND (m <= 1 OR m >= 180)) AS duration_out_of_range,
         count(*) FILTER (WHERE kept) AS kept,
         count(*) FILTER (WHERE kept AND s.date IS NULL) AS no_weather_match,
         count(*) FILTER (WHERE kept AND (pu.z IS NULL OR dz.z IS NULL)) AS no_zone_match
  FROM k
  LEFT JOIN slots s ON k.d = s.date AND k.h = s.hour
  LEFT JOIN zk pu ON k.PULocationID = pu.z
  LEFT JOIN zk dz ON k.DOLocationID = dz.z
)
SELECT rule, rows, 100.0 * rows / raw AS pct
FROM (UNPIVOT c ON null_time, null_zone, fare_not_positive, distance_not_positive, duration_out_of_range,
                 kept, no_weather_match, no_zone_match INTO NAME rule VALUE rows)
