-- Behaviour risk score: 10 * fraud rate + 1 / distinct products + |mean hour - 12| / 12.
WITH b AS (
    SELECT customer_id,
           sum(fraud_result) / count(*) AS fraud_rate,
           count(DISTINCT product_id) AS unique_products,
           avg(hour(transaction_start_time AT TIME ZONE 'UTC')) AS avg_transaction_hour
    FROM transactions
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, fraud_rate, unique_products, avg_transaction_hour,
       CASE WHEN unique_products > 0 AND avg_transaction_hour IS NOT NULL
            THEN 10 * fraud_rate + 1.0 / unique_products + abs(avg_transaction_hour - 12) / 12 END AS risk_score,
       unique_products = 0 AS no_products
FROM b
