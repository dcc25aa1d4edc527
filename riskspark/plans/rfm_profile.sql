-- Distribution summary of the per-customer features.
WITH t AS (
    SELECT customer_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
           transaction_start_time AT TIME ZONE 'UTC' AS ts
    FROM transactions
), snap AS (SELECT max(ts) AS s FROM t),
cf AS (
    SELECT customer_id,
           coalesce(sum(amt), 0.0) AS total_amount, avg(amt) AS avg_amount,
           coalesce(stddev_samp(amt), 0.0) AS std_amount, CAST(count(amt) AS DOUBLE) AS transaction_count,
           CAST(count(*) AS DOUBLE) AS frequency,
           floor((epoch_us((SELECT s FROM snap)) - epoch_us(max(ts))) / 86400000000.0) AS recency
    FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id
),
l AS (UNPIVOT cf ON total_amount, avg_amount, std_amount, transaction_count, frequency, recency INTO NAME feature VALUE x)
SELECT feature, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max,
       CASE WHEN count(x) < 3 THEN NULL WHEN var_pop(x) = 0 THEN 0.0 ELSE skewness(x) END AS skewness
FROM l GROUP BY feature
