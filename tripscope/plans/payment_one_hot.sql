SELECT payment_type,
       CAST(payment_type = 2 AS INTEGER) AS pay_cash,
       CAST(payment_type = 3 AS INTEGER) AS pay_no_charge,
       CAST(payment_type = 4 AS INTEGER) AS pay_dispute,
       CAST(payment_type = 5 AS INTEGER) AS pay_unknown,
       CAST(payment_type = 6 AS INTEGER) AS pay_voided
FROM taxi_trips
