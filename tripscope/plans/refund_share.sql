SELECT count(*) FILTER (WHERE total_amount < 0) AS n_negative, count(*) AS n_total,
       100.0 * count(*) FILTER (WHERE total_amount < 0) / count(*) AS pct_negative
FROM taxi_trips
