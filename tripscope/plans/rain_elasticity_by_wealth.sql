-- requires: integrated_trips, clean_weather, dominant_wealth_by_borough
WITH slots AS (
  SELECT DISTINCT date, hour, precipitation FROM clean_weather
  WHERE precipitation IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL
), tiers AS (
  SELECT DISTINCT dominant_wealth AS pickup_wealth FROM dominant_wealth_by_borough
  WHERE dominant_wealth IS NOT NULL
), counts AS (
  SELECT pickup_wealth, pickup_date, pickup_hour, precipitation, count(*) AS c
  FROM integrated_trips WHERE pickup_wealth IS NOT NULL AND precipitation IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT t.pickup_wealth, s.precipitation AS x, coalesce(c.c, 0) AS y
  FROM tiers t CROSS JOIN slots s
  LEFT JOIN counts c ON c.pickup_wealth = t.pickup_wealth AND c.pickup_date = s.date
                    AND c.pickup_hour = s.hour AND c.precipitation = s.precipitation
)
SELECT pickup_wealth, count(*) AS weather_hours, CAST(sum(y) AS BIGINT) AS trip_count,
       sum(y) / count(*) AS trips_per_hour,
       regr_slope(y, x) AS trips_per_mm,
       (avg(y) FILTER (WHERE x > 0)) / nullif(avg(y) FILTER (WHERE x <= 0), 0) AS rain_to_clear_ratio
FROM grid GROUP BY 1 ORDER BY 1
