-- IQR outlier count and percent of all rows with the five-number summary.
WITH l AS (UNPIVOT (SELECT CAST(country_code AS DOUBLE) AS country_code, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, CAST(pricing_strategy AS DOUBLE) AS pricing_strategy, CAST(fraud_result AS DOUBLE) AS fraud_result FROM transactions) ON country_code, amount, value, pricing_strategy, fraud_result INTO NAME column_name VALUE x),
q AS (
    SELECT column_name, min(x) AS mn, max(x) AS mx, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med,
           quantile_cont(x, 0.75) AS q3
    FROM l GROUP BY column_name
)
SELECT q.column_name,
       count(*) FILTER (WHERE l.x < q.q1 - 1.5 * (q.q3 - q.q1) OR l.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outlier_count,
       100.0 * count(*) FILTER (WHERE l.x < q.q1 - 1.5 * (q.q3 - q.q1) OR l.x > q.q3 + 1.5 * (q.q3 - q.q1))
             / (SELECT count(*) FROM transactions) AS outlier_percent,
       any_value(q.mn) AS min, any_value(q.q1) AS q1, any_value(q.med) AS median, any_value(q.q3) AS q3, any_value(q.mx) AS max
FROM q JOIN l ON l.column_name = q.column_name
GROUP BY q.column_name
