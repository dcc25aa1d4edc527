-- Each transaction of a known customer with calendar fields and its customer's features.
WITH t AS (
    SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
           transaction_start_time AT TIME ZONE 'UTC' AS ts
    FROM transactions
), snap AS (SELECT max(ts) AS s FROM t),
c AS (
    SELECT customer_id,
           coalesce(sum(amt), 0.0) AS total_amount,
           avg(amt) AS avg_amount,
           coalesce(stddev_samp(amt), 0.0) AS std_amount,
           count(amt) AS transaction_count,
           count(*) AS frequency,
           CAST(floor((epoch_us((SELECT s FROM snap)) - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS recency
    FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT t.transaction_id, t.customer_id, c.recency, c.frequency, c.total_amount, c.avg_amount,
       c.std_amount, c.transaction_count,
       CAST(hour(t.ts) AS INTEGER) AS transaction_hour, CAST(day(t.ts) AS INTEGER) AS transaction_day,
       t.product_category, t.channel_id, t.provider_id
FROM t JOIN c ON t.customer_id = c.customer_id
