-- Calendar fields of each transaction in UTC; Monday = 0.
WITH t AS (SELECT transaction_id, customer_id, transaction_start_time AT TIME ZONE 'UTC' AS ts FROM transactions)
SELECT transaction_id, customer_id,
       CAST(hour(ts) AS INTEGER) AS transaction_hour,
       CAST(day(ts) AS INTEGER) AS transaction_day,
       CAST(month(ts) AS INTEGER) AS transaction_month,
       CAST(year(ts) AS INTEGER) AS transaction_year,
       CAST(isodow(ts) - 1 AS INTEGER) AS transaction_dayofweek,
       CAST(CASE WHEN ts IS NULL THEN NULL WHEN isodow(ts) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS transaction_weekend
FROM t
