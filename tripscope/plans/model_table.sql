SELECT * FROM (
  SELECT trip_distance, fare_amount, passenger_count,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
         CAST(tip_amount > 0 AS INTEGER) AS tipped
  FROM taxi_trips
  WHERE payment_type = 1 AND fare_amount > 0 AND trip_distance > 0
) WHERE trip_distance IS NOT NULL AND fare_amount IS NOT NULL AND passenger_count IS NOT NULL
    AND hour IS NOT NULL AND tipped IS NOT NULL
