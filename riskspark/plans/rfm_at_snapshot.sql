-- RFM against the fixed instant 2026-04-01T00:00:00Z; later rows still count.
WITH t AS (
    SELECT customer_id,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
           transaction_start_time AT TIME ZONE 'UTC' AS ts
    FROM transactions
)
SELECT customer_id,
       CAST(floor((epoch_us(TIMESTAMP '2026-04-01 00:00:00') - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS recency,
       count(*) AS frequency,
       abs(coalesce(sum(amt), 0.0)) AS monetary_total
FROM t
WHERE customer_id IS NOT NULL
GROUP BY customer_id
