-- Coefficient times distance from the mean, for every customer and model feature.
WITH t AS (
    SELECT customer_id, fraud_result, product_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
           transaction_start_time AT TIME ZONE 'UTC' AS ts
    FROM transactions
), snap AS (SELECT max(ts) AS s FROM t),
rfm AS (
    SELECT customer_id,
           CAST(CAST(floor((epoch_us((SELECT s FROM snap)) - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS DOUBLE) AS recency,
           CAST(count(*) AS DOUBLE) AS frequency, abs(coalesce(sum(amt), 0.0)) AS monetary_total
    FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING max(ts) IS NOT NULL
), m AS (
    SELECT run_id, feature_names, intercept, coefficients FROM model_registry
    WHERE status = 'promoted' AND intercept IS NOT NULL AND coefficients IS NOT NULL
    ORDER BY trained_at DESC, run_id DESC LIMIT 1
),
weights AS (SELECT unnest(feature_names) AS feature, unnest(coefficients) AS weight FROM m),
long AS (
    UNPIVOT rfm ON recency, frequency, monetary_total INTO NAME feature VALUE feature_value
), c AS (
    SELECT customer_id, feature, feature_value,
           weight * (feature_value - avg(feature_value) OVER (PARTITION BY feature)) AS contribution
    FROM long JOIN weights USING (feature)
)
SELECT customer_id, feature, feature_value, contribution,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY round(contribution, 9) DESC, feature) AS INTEGER) AS reason_rank
FROM c
