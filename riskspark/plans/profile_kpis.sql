-- Headline figures of the transaction table.
WITH a AS (SELECT CASE WHEN isnan(amount) THEN NULL ELSE amount END AS x FROM transactions)
SELECT (SELECT count(*) FROM transactions) AS transactions,
       (SELECT count(DISTINCT customer_id) FROM transactions) AS customers,
       (SELECT CAST(sum(fraud_result) AS BIGINT) FROM transactions) AS fraud_count,
       100.0 * (SELECT sum(fraud_result) FROM transactions) / (SELECT count(*) FROM transactions) AS fraud_percent,
       avg(x) AS amount_mean, quantile_cont(x, 0.5) AS amount_median,
       CASE WHEN count(x) < 3 THEN NULL WHEN var_pop(x) = 0 THEN 0.0 ELSE skewness(x) END AS amount_skewness
FROM a
