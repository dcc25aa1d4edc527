-- RFM per customer joined to the behaviour proxy label.
WITH t AS (
    SELECT customer_id, fraud_result, product_id,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
           transaction_start_time AT TIME ZONE 'UTC' AS ts
    FROM transactions
), snap AS (SELECT max(ts) AS s FROM t),
b AS (
    SELECT customer_id,
           CAST(floor((epoch_us((SELECT s FROM snap)) - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS recency,
           count(*) AS frequency,
           abs(coalesce(sum(amt), 0.0)) AS monetary_total,
           sum(fraud_result) / count(*) AS fraud_rate,
           count(DISTINCT product_id) AS unique_products,
           avg(hour(ts)) AS avg_hour
    FROM t
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), s AS (
    SELECT *, CASE WHEN unique_products > 0 AND avg_hour IS NOT NULL
                   THEN 10 * fraud_rate + 1.0 / unique_products + abs(avg_hour - 12) / 12 END AS risk_score
    FROM b
), thr AS (SELECT quantile_cont(risk_score, 0.7) AS q FROM s WHERE risk_score IS NOT NULL)
SELECT customer_id, recency, frequency, monetary_total,
       CAST(CASE WHEN unique_products = 0 OR risk_score >= (SELECT q FROM thr) THEN 1 ELSE 0 END AS INTEGER) AS is_high_risk
FROM s
