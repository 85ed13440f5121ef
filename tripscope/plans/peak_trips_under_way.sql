-- requires: clean_trips
WITH d AS (
  SELECT PULocationID, tpep_pickup_datetime AS s, tpep_dropoff_datetime AS e,
         unnest(generate_series(CAST(tpep_pickup_datetime AS DATE)::TIMESTAMP, tpep_dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
  FROM clean_trips
), c AS (
  SELECT PULocationID, CAST(day AS DATE) AS date, greatest(s, day) AS moment, 1 AS n FROM d
  UNION ALL
  SELECT PULocationID, CAST(day AS DATE), e, -1 FROM d WHERE e < day + INTERVAL 1 DAY
), t AS (SELECT PULocationID, date, moment, sum(n) AS n FROM c GROUP BY ALL),
r AS (SELECT PULocationID, date, moment, sum(n) OVER (PARTITION BY PULocationID, date ORDER BY moment) AS n FROM t)
SELECT DISTINCT ON (PULocationID, date) PULocationID, date, CAST(n AS BIGINT) AS peak_trips, moment AS peak_start
FROM r ORDER BY PULocationID, date, n DESC, moment
