-- requires: integrated_trips
WITH q1 AS (
  SELECT pickup_wealth, weather_severity, CAST(count(*) AS DOUBLE) AS trip_count
  FROM integrated_trips WHERE pickup_wealth IS NOT NULL GROUP BY 1, 2
), q2 AS (
  SELECT pickup_wealth, weather_severity,
         CAST(round(CAST(avg(tip_amount / fare_amount) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_tip_percentage
  FROM integrated_trips WHERE pickup_wealth IS NOT NULL AND fare_amount > 0 GROUP BY 1, 2
), q3 AS (
  SELECT pickup_wealth, weather_severity, CAST(count(*) AS DOUBLE) AS airport_trips
  FROM integrated_trips WHERE strpos(dropoff_zone, 'Airport') > 0 GROUP BY 1, 2
), q4 AS (
  SELECT pickup_wealth, weather_severity,
         CAST(round(CAST(avg(fare_amount / duration_min) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_fare_per_minute,
         CAST(round(CAST(avg(duration_min) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_duration_min
  FROM integrated_trips WHERE pickup_wealth IS NOT NULL AND duration_min > 0 GROUP BY 1, 2
), q5 AS (
  SELECT CAST(NULL AS VARCHAR) AS pickup_wealth, weather_severity, CAST(count(*) AS DOUBLE) AS total_trips,
         CAST(round(CAST(avg(duration_min) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_duration_min,
         CAST(round(CAST(avg(trip_distance / (duration_min / 60)) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_speed_mph
  FROM integrated_trips WHERE duration_min > 0 GROUP BY 2
)
SELECT 'demand_by_wealth_weather' AS report, pickup_wealth, weather_severity, 'trip_count' AS measure, trip_count AS value FROM q1
UNION ALL SELECT 'tips_by_wealth_weather', pickup_wealth, weather_severity, 'avg_tip_percentage', avg_tip_percentage FROM q2
UNION ALL SELECT 'airport_trips_by_wealth_weather', pickup_wealth, weather_severity, 'airport_trips', airport_trips FROM q3
UNION ALL SELECT 'fare_rate_by_wealth_weather', pickup_wealth, weather_severity, 'avg_fare_per_minute', avg_fare_per_minute FROM q4
UNION ALL SELECT 'fare_rate_by_wealth_weather', pickup_wealth, weather_severity, 'avg_duration_min', avg_duration_min FROM q4
UNION ALL SELECT 'operations_by_weather', pickup_wealth, weather_severity, 'total_trips', total_trips FROM q5
UNION ALL SELECT 'operations_by_weather', pickup_wealth, weather_severity, 'avg_duration_min', avg_duration_min FROM q5
UNION ALL SELECT 'operations_by_weather', pickup_wealth, weather_severity, 'avg_speed_mph', avg_speed_mph FROM q5
