-- Flag customers whose behaviour score is at or above its 0.7 quantile, and those without products.
WITH b AS (
    SELECT customer_id,
           sum(fraud_result) / count(*) AS fraud_rate,
           count(DISTINCT product_id) AS unique_products,
           avg(hour(transaction_start_time AT TIME ZONE 'UTC')) AS avg_hour
    FROM transactions
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), s AS (
    SELECT customer_id, unique_products,
           CASE WHEN unique_products > 0 AND avg_hour IS NOT NULL
                THEN 10 * fraud_rate + 1.0 / unique_products + abs(avg_hour - 12) / 12 END AS risk_score
    FROM b
), thr AS (SELECT quantile_cont(risk_score, 0.7) AS q FROM s WHERE risk_score IS NOT NULL)
SELECT customer_id, risk_score,
       CAST(CASE WHEN unique_products = 0 OR risk_score >= (SELECT q FROM thr) THEN 1 ELSE 0 END AS INTEGER) AS is_high_risk
FROM s
