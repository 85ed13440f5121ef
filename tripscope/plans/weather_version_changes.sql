-- requires: weather_data_lines
WITH f AS (SELECT min(source_file) AS first, max(source_file) AS last FROM weather_data_lines),
r AS (
  SELECT time, temperature, precipitation, wind_speed, count(*) FILTER (source_file <> last) AS old_rows, count(*) FILTER (source_file <> first) AS new_rows
  FROM weather_data_lines, f GROUP BY ALL
), c AS (SELECT *, sum(old_rows) OVER (PARTITION BY time) AS o, sum(new_rows) OVER (PARTITION BY time) AS n FROM r)
SELECT time, temperature, precipitation, wind_speed, CASE WHEN o = 0 THEN 'inserted' WHEN n = 0 THEN 'deleted' ELSE 'updated' END AS change, old_rows, new_rows
FROM c WHERE old_rows <> new_rows
