-- requires: weather_data_lines
SELECT date, hour, time, temperature, precipitation, wind_speed, weather_severity, parsed_time, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY date, hour ORDER BY source_file DESC, line_no DESC) AS rn
      FROM weather_data_lines)
WHERE rn = 1
