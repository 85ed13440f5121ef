SELECT CAST(row_number() OVER (ORDER BY trip_distance DESC NULLS LAST, fare_amount DESC NULLS LAST, total_amount DESC NULLS LAST) AS INTEGER) AS rank,
       trip_distance, fare_amount, total_amount
FROM taxi_trips
ORDER BY rank LIMIT 10
