-- requires: clean_trips
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS rows
FROM clean_trips GROUP BY 1 ORDER BY 1
