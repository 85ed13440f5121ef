-- requires: integrated_trips, clean_weather, dominant_wealth_by_borough
WITH slots AS (SELECT DISTINCT date, hour, weather_severity FROM clean_weather),
tiers AS (SELECT DISTINCT dominant_wealth AS pickup_wealth FROM dominant_wealth_by_borough
          WHERE dominant_wealth IS NOT NULL),
counts AS (SELECT pickup_wealth, pickup_date, pickup_hour, weather_severity, count(*) AS c
           FROM integrated_trips WHERE pickup_wealth IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT tiers.pickup_wealth, s.weather_severity, coalesce(c.c, 0) AS c
  FROM tiers CROSS JOIN slots s
  LEFT JOIN counts c ON c.pickup_wealth = tiers.pickup_wealth AND c.pickup_date = s.date
                    AND c.pickup_hour = s.hour AND c.weather_severity = s.weather_severity
)
SELECT pickup_wealth, weather_severity, count(*) AS weather_hours, CAST(sum(c) AS BIGINT) AS trip_count,
       sum(c) / count(*) AS trips_per_hour, var_samp(c) AS hourly_variance
FROM grid GROUP BY 1, 2 ORDER BY 1, 2
