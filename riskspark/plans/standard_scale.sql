-- RFM standardised by mean and population deviation (constant columns give 0).
WITH t AS (
    SELECT customer_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
           transaction_start_time AT TIME ZONE 'UTC' AS ts
    FROM transactions
), snap AS (SELECT max(ts) AS s FROM t),
rfm AS (
    SELECT customer_id,
           CAST(floor((epoch_us((SELECT s FROM snap)) - epoch_us(max(ts))) / 86400000000.0) AS DOUBLE) AS recency,
           CAST(count(*) AS DOUBLE) AS frequency, abs(coalesce(sum(amt), 0.0)) AS monetary_total
    FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id
), st AS (
    SELECT avg(recency) AS mr, stddev_pop(recency) AS sr, avg(frequency) AS mf, stddev_pop(frequency) AS sf,
           avg(monetary_total) AS mm, stddev_pop(monetary_total) AS sm
    FROM rfm
)
SELECT customer_id,
       CASE WHEN sr = 0 THEN CASE WHEN recency IS NOT NULL THEN 0.0 END ELSE (recency - mr) / sr END AS recency_scaled,
       CASE WHEN sf = 0 THEN 0.0 ELSE (frequency - mf) / sf END AS frequency_scaled,
       CASE WHEN sm = 0 THEN 0.0 ELSE (monetary_total - mm) / sm END AS monetary_total_scaled
FROM rfm, st
