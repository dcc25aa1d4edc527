-- Customers per month, level and level of the month before, each scored on the history up to then.
WITH t AS (
    SELECT customer_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
           transaction_start_time AT TIME ZONE 'UTC' AS ts
    FROM transactions WHERE customer_id IS NOT NULL AND transaction_start_time IS NOT NULL
), months AS (
    SELECT month, row_number() OVER (ORDER BY month) AS number
    FROM (SELECT DISTINCT CAST(date_trunc('month', ts) AS DATE) AS month FROM t)
), f AS (
    SELECT customer_id, month, number,
           CAST(floor((epoch_us(CAST(month + INTERVAL 1 MONTH AS TIMESTAMP)) - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS recency,
           count(*) AS frequency, abs(coalesce(sum(amt), 0.0)) AS monetary_total
    FROM months JOIN t ON t.ts < month + INTERVAL 1 MONTH GROUP BY customer_id, month, number
), m AS (
    SELECT run_id, feature_names, intercept, coefficients FROM model_registry
    WHERE status = 'promoted' AND intercept IS NOT NULL AND coefficients IS NOT NULL
    ORDER BY trained_at DESC, run_id DESC LIMIT 1
),
s AS (
    SELECT customer_id, month, number, CASE WHEN p >= 0.5 THEN 'high' ELSE 'low' END AS level
    FROM (SELECT f.*, 1 / (1 + exp(-(m.intercept
               + m.coefficients[1] * CASE m.feature_names[1] WHEN 'recency' THEN f.recency WHEN 'frequency' THEN f.frequency ELSE f.monetary_total END
               + m.coefficients[2] * CASE m.feature_names[2] WHEN 'recency' THEN f.recency WHEN 'frequency' THEN f.frequency ELSE f.monetary_total END
               + m.coefficients[3] * CASE m.feature_names[3] WHEN 'recency' THEN f.recency WHEN 'frequency' THEN f.frequency ELSE f.monetary_total END))) AS p FROM f, m)
)
SELECT s.month, coalesce(before.level, 'new') AS previous_level, s.level, count(*) AS customers
FROM s LEFT JOIN s AS before ON before.customer_id = s.customer_id AND before.number = s.number - 1
GROUP BY ALL
