-- requires: clean_trips, weather_data_lines, weather_gap_fill
WITH own AS (
  SELECT DISTINCT ON (date_trunc('hour', parsed_time)) date_trunc('hour', parsed_time) AS t, temperature, precipitation
  FROM weather_data_lines WHERE parsed_time IS NOT NULL
  ORDER BY date_trunc('hour', parsed_time), source_file DESC, line_no DESC
), cells AS (
  SELECT 'trips' AS dataset, 'before' AS stage, unnest([
    {'m': 'passenger_count', 'v': passenger_count::DOUBLE}, {'m': 'trip_distance', 'v': trip_distance},
    {'m': 'fare_amount', 'v': fare_amount}, {'m': 'RatecodeID', 'v': RatecodeID::DOUBLE}]) AS c FROM taxi_trips
  UNION ALL
  SELECT 'trips', 'after', unnest([
    {'m': 'passenger_count', 'v': coalesce(passenger_count, (SELECT quantile_disc(passenger_count, 0.5) FROM taxi_trips))::DOUBLE},
    {'m': 'trip_distance', 'v': trip_distance}, {'m': 'fare_amount', 'v': fare_amount}, {'m': 'RatecodeID', 'v': RatecodeID::DOUBLE}]) FROM clean_trips
  UNION ALL
  SELECT 'weather', 'before', unnest([{'m': 'temperature', 'v': own.temperature}, {'m': 'precipitation', 'v': own.precipitation}])
  FROM weather_gap_fill g LEFT JOIN own ON own.t = g.parsed_time
  UNION ALL
  SELECT 'weather', 'after', unnest([{'m': 'temperature', 'v': temperature}, {'m': 'precipitation', 'v': precipitation}]) FROM weather_gap_fill
)
SELECT dataset, c.m AS measure, stage, count(*) AS rows, count(*) - count(c.v) AS missing, 100.0 * (count(*) - count(c.v)) / count(*) AS missing_pct,
       min(c.v) AS min_value, quantile_disc(c.v, 0.25) AS q1, quantile_disc(c.v, 0.5) AS median, quantile_disc(c.v, 0.75) AS q3, max(c.v) AS max_value
FROM cells GROUP BY ALL ORDER BY ALL
