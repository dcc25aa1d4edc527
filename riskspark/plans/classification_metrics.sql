-- Confusion counts and ratios of the current model against the proxy label.
WITH t AS (
    SELECT customer_id, fraud_result, product_id,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
           transaction_start_time AT TIME ZONE 'UTC' AS ts
    FROM transactions
), snap AS (SELECT max(ts) AS s FROM t),
b AS (
    SELECT customer_id,
           CAST(floor((epoch_us((SELECT s FROM snap)) - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS recency,
           count(*) AS frequency, abs(coalesce(sum(amt), 0.0)) AS monetary_total,
           sum(fraud_result) / count(*) AS fraud_rate, count(DISTINCT product_id) AS unique_products,
           avg(hour(ts)) AS avg_hour
    FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id
), s AS (
    SELECT *, CASE WHEN unique_products > 0 AND avg_hour IS NOT NULL
                   THEN 10 * fraud_rate + 1.0 / unique_products + abs(avg_hour - 12) / 12 END AS risk_score
    FROM b
), thr AS (SELECT quantile_cont(risk_score, 0.7) AS q FROM s WHERE risk_score IS NOT NULL),
lab0 AS (
    SELECT customer_id, recency, frequency, monetary_total,
           CASE WHEN unique_products = 0 OR risk_score >= (SELECT q FROM thr) THEN 1 ELSE 0 END AS y
    FROM s
),
lab AS (SELECT * FROM lab0 WHERE recency IS NOT NULL),
m AS (
    SELECT run_id, feature_names, intercept, coefficients FROM model_registry
    WHERE status = 'promoted' AND intercept IS NOT NULL AND coefficients IS NOT NULL
    ORDER BY trained_at DESC, run_id DESC LIMIT 1
),
sc AS (
    SELECT lab.customer_id, lab.y, m.*, 1 / (1 + exp(-(m.intercept + m.coefficients[1] * CASE m.feature_names[1] WHEN 'recency' THEN lab.recency WHEN 'frequency' THEN lab.frequency ELSE lab.monetary_total END + m.coefficients[2] * CASE m.feature_names[2] WHEN 'recency' THEN lab.recency WHEN 'frequency' THEN lab.frequency ELSE lab.monetary_total END + m.coefficients[3] * CASE m.feature_names[3] WHEN 'recency' THEN lab.recency WHEN 'frequency' THEN lab.frequency ELSE lab.monetary_total END))) AS p
    FROM lab, m
)
, c AS (
    SELECT count(*) FILTER (WHERE y = 1 AND p > 0.5) AS tp,
           count(*) FILTER (WHERE y = 0 AND p > 0.5) AS fp,
           count(*) FILTER (WHERE y = 0 AND NOT p > 0.5) AS tn,
           count(*) FILTER (WHERE y = 1 AND NOT p > 0.5) AS fn
    FROM sc
)
SELECT tp, fp, tn, fn,
       coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 0.0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2 * (coalesce(tp / nullif(tp + fp, 0), 0.0) * coalesce(tp / nullif(tp + fn, 0), 0.0))
                / nullif(coalesce(tp / nullif(tp + fp, 0), 0.0) + coalesce(tp / nullif(tp + fn, 0), 0.0), 0), 0.0) AS f1
FROM c
