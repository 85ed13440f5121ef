-- requires: weather_data_lines
-- Data lines of the weather downloads, parsed into typed hours.
SELECT time, temperature, precipitation, wind_speed, weather_severity, parsed_time, date, hour
FROM weather_data_lines
