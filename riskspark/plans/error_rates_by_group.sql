-- False alarms and misses of the current model by the customers' main values.
WITH t AS (
    SELECT customer_id, fraud_result, product_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
           transaction_start_time AT TIME ZONE 'UTC' AS ts
    FROM transactions
), snap AS (SELECT max(ts) AS s FROM t),
b AS (
    SELECT customer_id,
           CAST(floor((epoch_us((SELECT s FROM snap)) - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS recency,
           count(*) AS frequency, abs(coalesce(sum(amt), 0.0)) AS monetary_total,
           sum(fraud_result) / count(*) AS fraud_rate, count(DISTINCT product_id) AS products, avg(hour(ts)) AS avg_hour
    FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id
), s AS (
    SELECT *, CASE WHEN products > 0 AND avg_hour IS NOT NULL
                   THEN 10 * fraud_rate + 1.0 / products + abs(avg_hour - 12) / 12 END AS risk_score
    FROM b
), labelled AS (
    SELECT *, CASE WHEN products = 0 OR round(risk_score, 9) >= (SELECT round(quantile_cont(risk_score, 0.7), 9) FROM s)
                   THEN 1 ELSE 0 END AS truth
    FROM s
), m AS (
    SELECT run_id, feature_names, intercept, coefficients FROM model_registry
    WHERE status = 'promoted' AND intercept IS NOT NULL AND coefficients IS NOT NULL
    ORDER BY trained_at DESC, run_id DESC LIMIT 1
),
p AS (
    SELECT c.*, 1 / (1 + exp(-(m.intercept
               + m.coefficients[1] * CASE m.feature_names[1] WHEN 'recency' THEN c.recency WHEN 'frequency' THEN c.frequency ELSE c.monetary_total END
               + m.coefficients[2] * CASE m.feature_names[2] WHEN 'recency' THEN c.recency WHEN 'frequency' THEN c.frequency ELSE c.monetary_total END
               + m.coefficients[3] * CASE m.feature_names[3] WHEN 'recency' THEN c.recency WHEN 'frequency' THEN c.frequency ELSE c.monetary_total END))) AS p
    FROM labelled c, m WHERE recency IS NOT NULL
),
tidy AS (
    SELECT customer_id, attribute, value, count(*) AS n
    FROM (
        SELECT customer_id, unnest(['product_category', 'channel_id', 'provider_id']) AS attribute,
               translate(trim(translate(unnest([product_category, channel_id, provider_id]), chr(160), '_'), ' '),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS value
        FROM transactions WHERE customer_id IS NOT NULL
    ) WHERE value IS NOT NULL GROUP BY ALL
), main AS (
    SELECT customer_id, attribute, value AS group_value FROM tidy
    QUALIFY row_number() OVER (PARTITION BY customer_id, attribute ORDER BY n DESC, value) = 1
), each AS (
    SELECT a.attribute, main.group_value, p.truth, p.p >= 0.5 AS flagged
    FROM p CROSS JOIN (SELECT unnest(['product_category', 'channel_id', 'provider_id']) AS attribute) a
    LEFT JOIN main ON main.customer_id = p.customer_id AND main.attribute = a.attribute
)
SELECT attribute, group_value, count(*) AS customers, count(*) FILTER (truth = 1) AS high_risk_customers,
       count(*) FILTER (flagged) AS flagged_customers,
       count(*) FILTER (flagged AND truth = 0) / nullif(count(*) FILTER (truth = 0), 0) AS false_alarm_rate,
       count(*) FILTER (NOT flagged AND truth = 1) / nullif(count(*) FILTER (truth = 1), 0) AS miss_rate
FROM each GROUP BY attribute, group_value
