-- Pearson r of every ordered pair of numeric columns over rows with both present.
WITH v AS (SELECT CAST(country_code AS DOUBLE) AS country_code, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, CAST(pricing_strategy AS DOUBLE) AS pricing_strategy, CAST(fraud_result AS DOUBLE) AS fraud_result FROM transactions),
l AS (UNPIVOT (SELECT row_number() OVER () AS rid, * FROM v) ON country_code, amount, value, pricing_strategy, fraud_result INTO NAME column_name VALUE x),
p AS (
    SELECT a.column_name AS col_a, b.column_name AS col_b,
           covar_samp(a.x, b.x) AS cv, stddev_samp(a.x) AS sa, stddev_samp(b.x) AS sb
    FROM l a JOIN l b ON a.rid = b.rid
    GROUP BY ALL
)
SELECT col_a, col_b,
       CASE WHEN sa > 0 AND sb > 0 THEN CASE WHEN col_a = col_b THEN 1.0 ELSE cv / (sa * sb) END END AS r
FROM p
