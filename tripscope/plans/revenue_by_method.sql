SELECT CASE payment_type WHEN 1 THEN 'credit_card' WHEN 2 THEN 'cash' WHEN 3 THEN 'no_charge'
                         WHEN 4 THEN 'dispute' WHEN 5 THEN 'unknown' WHEN 6 THEN 'voided'
                         ELSE 'other' END AS payment_label,
       count(*) AS n_trips,
       CAST(round(CAST(sum(total_amount) AS DECIMAL(38,9)), 0) AS DOUBLE) AS revenue_usd,
       CAST(round(CAST(avg(total_amount) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_total_usd,
       CAST(round(CAST(avg(fare_amount) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_fare_usd
FROM taxi_trips GROUP BY 1 ORDER BY 2 DESC, 1
