-- Mean, median and adjusted skewness of the numeric columns.
WITH l AS (UNPIVOT (SELECT CAST(country_code AS DOUBLE) AS country_code, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, CAST(pricing_strategy AS DOUBLE) AS pricing_strategy, CAST(fraud_result AS DOUBLE) AS fraud_result FROM transactions) ON country_code, amount, value, pricing_strategy, fraud_result INTO NAME column_name VALUE x)
SELECT column_name, avg(x) AS mean, quantile_cont(x, 0.5) AS median,
       CASE WHEN count(x) < 3 THEN NULL WHEN var_pop(x) = 0 THEN 0.0 ELSE skewness(x) END AS skewness
FROM l GROUP BY column_name
