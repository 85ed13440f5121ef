SELECT rideable_type, member_casual, count(*) AS count
FROM bike_rides GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
