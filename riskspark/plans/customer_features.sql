-- Per-customer amount statistics, counts and floored-day recency.
WITH t AS (
    SELECT customer_id,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
           transaction_start_time AT TIME ZONE 'UTC' AS ts
    FROM transactions
), snap AS (SELECT max(ts) AS s FROM t)
SELECT customer_id,
       coalesce(sum(amt), 0.0) AS total_amount,
       avg(amt) AS avg_amount,
       coalesce(stddev_samp(amt), 0.0) AS std_amount,
       count(amt) AS transaction_count,
       count(*) AS frequency,
       CAST(floor((epoch_us((SELECT s FROM snap)) - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS recency
FROM t
WHERE customer_id IS NOT NULL
GROUP BY customer_id
