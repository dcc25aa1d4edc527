-- Fraud and lapse from 2026-04-01 on, by the proxy label of the history before.
WITH t AS (
    SELECT customer_id, fraud_result, product_id, transaction_start_time AT TIME ZONE 'UTC' AS ts
    FROM transactions WHERE customer_id IS NOT NULL AND transaction_start_time IS NOT NULL
), b AS (
    SELECT customer_id, sum(fraud_result) / count(*) AS fraud_rate, count(DISTINCT product_id) AS products,
           avg(hour(ts)) AS avg_hour
    FROM t WHERE ts < TIMESTAMP '2026-04-01' GROUP BY customer_id
), s AS (
    SELECT *, CASE WHEN products > 0 THEN 10 * fraud_rate + 1.0 / products + abs(avg_hour - 12) / 12 END AS risk_score
    FROM b
), labelled AS (
    SELECT customer_id, CASE WHEN products = 0 OR round(risk_score, 9) >= (SELECT round(quantile_cont(risk_score, 0.7), 9) FROM s)
                             THEN 1 ELSE 0 END AS is_high_risk
    FROM s
), later AS (
    SELECT customer_id, max(fraud_result) AS fraud FROM t WHERE ts >= TIMESTAMP '2026-04-01' GROUP BY customer_id
)
SELECT is_high_risk, count(*) AS customers,
       count(*) FILTER (fraud = 1) AS later_fraud_customers, count(*) FILTER (fraud = 1) / count(*) AS later_fraud_rate,
       count(*) FILTER (later.customer_id IS NULL) AS lapsed_customers,
       count(*) FILTER (later.customer_id IS NULL) / count(*) AS lapsed_rate
FROM labelled LEFT JOIN later USING (customer_id)
GROUP BY is_high_risk
