-- Count, mean, sample deviation, min, exact quartiles and max of the numeric columns.
WITH l AS (UNPIVOT (SELECT CAST(country_code AS DOUBLE) AS country_code, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, CAST(pricing_strategy AS DOUBLE) AS pricing_strategy, CAST(fraud_result AS DOUBLE) AS fraud_result FROM transactions) ON country_code, amount, value, pricing_strategy, fraud_result INTO NAME column_name VALUE x)
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM l GROUP BY column_name
