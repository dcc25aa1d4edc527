-- Customers approved and refused at every distinct rounded probability.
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
per_cutoff AS (
    SELECT CAST(round_even(p, 4) AS DECIMAL(5, 4)) AS cutoff, count(*) AS n, sum(truth) AS high FROM p GROUP BY cutoff
), totals AS (SELECT sum(n) AS n, sum(n - high) AS low FROM per_cutoff),
c AS (
    SELECT a.cutoff, coalesce(sum(b.n), 0) AS approved, coalesce(sum(b.high), 0) AS approved_high
    FROM per_cutoff a LEFT JOIN per_cutoff b ON b.cutoff < a.cutoff GROUP BY a.cutoff
)
SELECT cutoff, CAST(approved AS BIGINT) AS approved_customers, CAST(approved_high AS BIGINT) AS approved_high_risk,
       CAST(low - (approved - approved_high) AS BIGINT) AS refused_low_risk, approved / n AS approval_rate,
       CASE WHEN approved > 0 THEN approved_high / approved END AS approved_risk_rate
FROM c, totals
