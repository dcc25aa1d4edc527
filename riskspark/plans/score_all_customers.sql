-- Every customer's RFM scored with the current promoted logistic model.
WITH t AS (
    SELECT customer_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
           transaction_start_time AT TIME ZONE 'UTC' AS ts
    FROM transactions
), snap AS (SELECT max(ts) AS s FROM t),
rfm AS (
    SELECT customer_id,
           CAST(floor((epoch_us((SELECT s FROM snap)) - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS recency,
           count(*) AS frequency, abs(coalesce(sum(amt), 0.0)) AS monetary_total
    FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id
),
m AS (
    SELECT run_id, feature_names, intercept, coefficients FROM model_registry
    WHERE status = 'promoted' AND intercept IS NOT NULL AND coefficients IS NOT NULL
    ORDER BY trained_at DESC, run_id DESC LIMIT 1
),
s AS (
    SELECT rfm.*, m.run_id,
           1 / (1 + exp(-(m.intercept
               + m.coefficients[1] * CASE m.feature_names[1] WHEN 'recency' THEN rfm.recency WHEN 'frequency' THEN rfm.frequency ELSE rfm.monetary_total END
               + m.coefficients[2] * CASE m.feature_names[2] WHEN 'recency' THEN rfm.recency WHEN 'frequency' THEN rfm.frequency ELSE rfm.monetary_total END
               + m.coefficients[3] * CASE m.feature_names[3] WHEN 'recency' THEN rfm.recency WHEN 'frequency' THEN rfm.frequency ELSE rfm.monetary_total END))) AS p
    FROM rfm, m
)
SELECT customer_id, recency, frequency, monetary_total, round_even(p, 4) AS risk_probability,
       CAST(p >= 0.5 AS INTEGER) AS is_high_risk,
       CASE WHEN p >= 0.5 THEN 'high' WHEN p < 0.5 THEN 'low' END AS risk_level, run_id AS model_version
FROM s
