SELECT CAST(hour(started_at) AS INTEGER) AS hour, count(*) AS count
FROM bike_rides GROUP BY 1 ORDER BY 1 NULLS FIRST
