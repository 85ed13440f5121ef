-- requires: integrated_trips, listing_boroughs
WITH dt AS (
  SELECT borough, TYPE AS dominant_type FROM (
    SELECT borough, TYPE, row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, TYPE) AS rn
    FROM listing_boroughs GROUP BY 1, 2) WHERE rn = 1
)
SELECT dt.dominant_type AS pickup_type, i.weather_severity, count(*) AS airport_trips
FROM integrated_trips i LEFT JOIN dt ON i.pickup_borough = dt.borough
WHERE strpos(i.dropoff_zone, 'Airport') > 0
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
