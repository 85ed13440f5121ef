-- Data lines of the weather downloads, parsed into typed hours, with their file and line.
WITH d AS (
  SELECT source_file, line_no, string_split(value, ',') AS f
  FROM weather_lines
  WHERE regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2},')
), p AS (
  SELECT source_file, line_no, f[1] AS time,
         TRY_CAST(trim(f[2]) AS DOUBLE) AS temperature,
         TRY_CAST(trim(f[3]) AS DOUBLE) AS precipitation,
         CASE WHEN f[4] <> '' THEN f[4] END AS wind_speed,
         TRY_CAST(replace(f[1], 'T', ' ') AS TIMESTAMP) AS parsed_time
  FROM d
)
SELECT source_file, line_no, time, temperature, precipitation, wind_speed,
       CASE WHEN precipitation > 5 THEN 'Heavy Rain/Snow'
            WHEN precipitation > 0 THEN 'Light Rain'
            ELSE 'Clear/Cloudy' END AS weather_severity,
       parsed_time,
       CAST(parsed_time AS DATE) AS date,
       CAST(hour(parsed_time) + CASE WHEN minute(parsed_time) >= 30 THEN 1 ELSE 0 END AS INTEGER) AS hour
FROM p
