WITH f AS (
  SELECT source_file, line_no, string_split(value, ',') AS f, list_transform(string_split(value, ','), lambda x: lower(trim(x))) AS names
  FROM weather_lines
), h AS (
  SELECT source_file, arg_min(names, line_no) AS names FROM f WHERE list_contains(names, 'time') GROUP BY source_file
), p AS (
  SELECT source_file, list_position(names, 'time') AS at_time,
         list_position(list_transform(names, lambda x: starts_with(x, 'temperature')), true) AS at_temperature,
         list_position(list_transform(names, lambda x: starts_with(x, 'precipitation')), true) AS at_precipitation,
         list_position(list_transform(names, lambda x: starts_with(x, 'wind_speed')), true) AS at_wind
  FROM h
), v AS (
  SELECT f.source_file,
         CASE WHEN p.source_file IS NULL THEN f[1] ELSE f[at_time] END AS time,
         CASE WHEN p.source_file IS NULL OR coalesce(at_temperature, 0) = 0 THEN f[2] ELSE f[at_temperature] END AS temperature,
         CASE WHEN p.source_file IS NULL OR coalesce(at_temperature, 0) = 0 THEN f[3] WHEN at_precipitation > 0 THEN f[at_precipitation] END AS precipitation,
         CASE WHEN p.source_file IS NULL THEN f[4] WHEN at_wind > 0 THEN f[at_wind] END AS wind_speed
  FROM f LEFT JOIN p ON f.source_file = p.source_file
), t AS (
  SELECT source_file, time, TRY_CAST(trim(temperature) AS DOUBLE) AS temperature, TRY_CAST(trim(precipitation) AS DOUBLE) AS precipitation,
         nullif(wind_speed, '') AS wind_speed, TRY_CAST(replace(time, 'T', ' ') AS TIMESTAMP) AS parsed_time
  FROM v WHERE regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
)
SELECT source_file, time, temperature, precipitation, wind_speed,
       CASE WHEN precipitation > 5 THEN 'Heavy Rain/Snow' WHEN precipitation > 0 THEN 'Light Rain' ELSE 'Clear/Cloudy' END AS weather_severity,
       parsed_time, CAST(parsed_time AS DATE) AS date,
       CAST(hour(parsed_time) + CASE WHEN minute(parsed_time) >= 30 THEN 1 ELSE 0 END AS INTEGER) AS hour
FROM t
