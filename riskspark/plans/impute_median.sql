-- Null and NaN replaced by each column's interpolated median.
WITH t AS (
    SELECT transaction_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS v, CAST(pricing_strategy AS DOUBLE) AS p
    FROM transactions
), m AS (SELECT quantile_cont(a, 0.5) AS ma, quantile_cont(v, 0.5) AS mv, quantile_cont(p, 0.5) AS mp FROM t)
SELECT transaction_id, coalesce(a, ma) AS amount, coalesce(v, mv) AS value, coalesce(p, mp) AS pricing_strategy
FROM t, m
