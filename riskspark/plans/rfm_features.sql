-- Recency (floored days to the latest time of all rows), row count and |sum of amounts|.
WITH t AS (
    SELECT customer_id,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
           transaction_start_time AT TIME ZONE 'UTC' AS ts
    FROM transactions
), snap AS (SELECT max(ts) AS s FROM t)
SELECT customer_id,
       CAST(floor((epoch_us((SELECT s FROM snap)) - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS recency,
       count(*) AS frequency,
       abs(coalesce(sum(amt), 0.0)) AS monetary_total
FROM t
WHERE customer_id IS NOT NULL
GROUP BY customer_id
