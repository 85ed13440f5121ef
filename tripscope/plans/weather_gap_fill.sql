-- requires: weather_data_lines
WITH obs AS (
  SELECT date_trunc('hour', parsed_time) AS t, temperature, precipitation,
         row_number() OVER (PARTITION BY date_trunc('hour', parsed_time) ORDER BY source_file DESC, line_no DESC) AS rn
  FROM weather_data_lines WHERE parsed_time IS NOT NULL
), win AS (SELECT t, temperature, precipitation FROM obs WHERE rn = 1),
spine AS (
  SELECT unnest(generate_series((SELECT min(t) FROM win), (SELECT max(t) FROM win), INTERVAL 1 HOUR)) AS t
)
SELECT s.t AS parsed_time, w.t IS NOT NULL AS observed,
       (SELECT arg_max(f.temperature, f.t) FROM win f
        WHERE f.temperature IS NOT NULL AND f.t <= s.t AND f.t >= s.t - INTERVAL 2 HOUR) AS temperature,
       w.precipitation,
       CASE WHEN w.precipitation > 5 THEN 'Heavy Rain/Snow' WHEN w.precipitation > 0 THEN 'Light Rain'
            ELSE 'Clear/Cloudy' END AS weather_severity
FROM spine s LEFT JOIN win w ON s.t = w.t
ORDER BY 1
