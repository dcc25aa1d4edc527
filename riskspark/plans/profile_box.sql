-- Quartiles, whiskers and outlier count per numeric column.
WITH l AS (UNPIVOT (SELECT CAST(country_code AS DOUBLE) AS country_code, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, CAST(pricing_strategy AS DOUBLE) AS pricing_strategy, CAST(fraud_result AS DOUBLE) AS fraud_result FROM transactions) ON country_code, amount, value, pricing_strategy, fraud_result INTO NAME column_name VALUE x),
q AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3
    FROM l GROUP BY column_name
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.column_name, any_value(f.q1) AS q1, any_value(f.med) AS median, any_value(f.q3) AS q3,
       min(l.x) FILTER (WHERE l.x >= f.lf) AS lower_whisker, max(l.x) FILTER (WHERE l.x <= f.uf) AS upper_whisker,
       count(*) FILTER (WHERE l.x < f.lf OR l.x > f.uf) AS outlier_count
FROM f JOIN l ON l.column_name = f.column_name
GROUP BY f.column_name
