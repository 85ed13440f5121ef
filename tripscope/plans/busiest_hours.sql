SELECT CAST(row_number() OVER (ORDER BY count DESC, hour ASC NULLS LAST) AS INTEGER) AS rank, hour, count
FROM (SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS count FROM taxi_trips GROUP BY 1)
ORDER BY rank LIMIT 5
