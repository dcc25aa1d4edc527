-- Thirty equal-width bins per numeric column, empty bins included.
WITH l AS (UNPIVOT (SELECT CAST(country_code AS DOUBLE) AS country_code, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, CAST(pricing_strategy AS DOUBLE) AS pricing_strategy, CAST(fraud_result AS DOUBLE) AS fraud_result FROM transactions) ON country_code, amount, value, pricing_strategy, fraud_result INTO NAME column_name VALUE x),
b AS (
    SELECT column_name,
           CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM l GROUP BY column_name
), w AS (SELECT *, (hi - lo) / 30 AS wd FROM b),
c AS (
    SELECT l.column_name, CAST(least(floor((l.x - w.lo) / w.wd), 29) + 1 AS INTEGER) AS bin, count(*) AS n
    FROM l JOIN w ON l.column_name = w.column_name GROUP BY ALL
)
SELECT w.column_name, CAST(g.bin AS INTEGER) AS bin, w.lo + (g.bin - 1) * w.wd AS lower, w.lo + g.bin * w.wd AS upper,
       coalesce(c.n, 0) AS bin_count
FROM w CROSS JOIN range(1, 31) AS g(bin)
LEFT JOIN c ON c.column_name = w.column_name AND c.bin = g.bin
