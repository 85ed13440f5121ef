-- requires: clean_trips, weather_data_lines
WITH w AS (
  SELECT DISTINCT ON (parsed_time) parsed_time, temperature, precipitation, weather_severity
  FROM weather_data_lines WHERE parsed_time IS NOT NULL ORDER BY parsed_time, source_file DESC, line_no DESC
)
SELECT t.*, w.parsed_time AS weather_time, w.temperature, w.precipitation, w.weather_severity,
       (epoch_us(t.tpep_pickup_datetime) - epoch_us(w.parsed_time)) / 6e7 AS reading_age_min
FROM clean_trips t ASOF LEFT JOIN w ON t.tpep_pickup_datetime >= w.parsed_time
