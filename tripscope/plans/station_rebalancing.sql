WITH rides AS (SELECT DISTINCT * FROM bike_rides),
m AS (
  SELECT start_station_name AS station, started_at AS moment, 1 AS n FROM rides
  UNION ALL
  SELECT end_station_name, ended_at, -1 FROM rides
), k AS (SELECT station, CAST(moment AS DATE) AS date, moment, n FROM m WHERE station IS NOT NULL AND moment IS NOT NULL),
r AS (
  SELECT station, date, sum(n) FILTER (n > 0) AS d, -sum(n) FILTER (n < 0) AS a,
         sum(sum(n)) OVER (PARTITION BY station, date ORDER BY moment) AS need
  FROM k GROUP BY station, date, moment
)
SELECT station, date, CAST(coalesce(sum(d), 0) AS BIGINT) AS departures, CAST(coalesce(sum(a), 0) AS BIGINT) AS arrivals,
       CAST(greatest(max(need), 0) AS BIGINT) AS bikes_needed
FROM r GROUP BY station, date
