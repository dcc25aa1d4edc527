-- Each request scored on the transactions loaded by its arrival.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, received_at, CASE WHEN json_valid(body) THEN body END AS body
    FROM score_requests
), named AS (
    SELECT request_id, received_at, json_extract_string(body, '$.customer_id') AS customer_id
    FROM r WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.customer_id') = 'VARCHAR'
), f AS (
    SELECT n.request_id, n.customer_id,
           CAST(floor((epoch_us(any_value(n.received_at)) - epoch_us(max(t.transaction_start_time))) / 86400000000.0) AS BIGINT) AS recency,
           count(t.loaded_at) AS frequency,
           abs(coalesce(sum(CASE WHEN isnan(t.amount) THEN NULL ELSE t.amount END), 0.0)) AS monetary_total
    FROM named n LEFT JOIN transactions t ON t.customer_id = n.customer_id AND t.loaded_at <= n.received_at
    GROUP BY n.request_id, n.customer_id
), m AS (
    SELECT run_id, feature_names, intercept, coefficients FROM model_registry
    WHERE status = 'promoted' AND intercept IS NOT NULL AND coefficients IS NOT NULL
    ORDER BY trained_at DESC, run_id DESC LIMIT 1
),
s AS (
    SELECT f.*, m.run_id,
           1 / (1 + exp(-(m.intercept
               + m.coefficients[1] * CASE m.feature_names[1] WHEN 'recency' THEN f.recency WHEN 'frequency' THEN f.frequency ELSE f.monetary_total END
               + m.coefficients[2] * CASE m.feature_names[2] WHEN 'recency' THEN f.recency WHEN 'frequency' THEN f.frequency ELSE f.monetary_total END
               + m.coefficients[3] * CASE m.feature_names[3] WHEN 'recency' THEN f.recency WHEN 'frequency' THEN f.frequency ELSE f.monetary_total END))) AS p
    FROM f, m
)
SELECT request_id, customer_id, recency, frequency, monetary_total,
       CASE WHEN recency IS NOT NULL THEN round_even(p, 4) END AS risk_probability,
       CASE WHEN recency IS NOT NULL THEN CAST(p >= 0.5 AS INTEGER) END AS is_high_risk, run_id AS model_version
FROM s
