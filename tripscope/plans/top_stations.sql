SELECT CAST(row_number() OVER (ORDER BY count DESC, start_station_name) AS INTEGER) AS rank,
       start_station_name, count
FROM (SELECT start_station_name, count(*) AS count FROM bike_rides
      WHERE start_station_name IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 5
