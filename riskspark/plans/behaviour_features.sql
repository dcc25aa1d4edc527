-- Fraud statistics, distinct products and channels and mean UTC hour per customer.
SELECT customer_id,
       CAST(sum(fraud_result) AS BIGINT) AS fraud_count,
       count(*) AS total_transactions,
       sum(fraud_result) / count(*) AS fraud_rate,
       count(DISTINCT product_id) AS unique_products,
       count(DISTINCT channel_id) AS unique_channels,
       avg(hour(transaction_start_time AT TIME ZONE 'UTC')) AS avg_transaction_hour
FROM transactions
WHERE customer_id IS NOT NULL
GROUP BY customer_id
