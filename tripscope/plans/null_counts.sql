SELECT count(*) FILTER (WHERE passenger_count IS NULL) AS passenger_count,
       count(*) FILTER (WHERE trip_distance IS NULL) AS trip_distance,
       count(*) FILTER (WHERE fare_amount IS NULL) AS fare_amount,
       count(*) FILTER (WHERE RatecodeID IS NULL) AS RatecodeID
FROM taxi_trips
