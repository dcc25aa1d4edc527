-- Null replaced by each column's most frequent value (ties to the smallest).
WITH m AS (
    SELECT (SELECT product_category FROM transactions WHERE product_category IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS pc,
           (SELECT channel_id FROM transactions WHERE channel_id IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS ch,
           (SELECT provider_id FROM transactions WHERE provider_id IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS pv
)
SELECT transaction_id, coalesce(product_category, pc) AS product_category,
       coalesce(channel_id, ch) AS channel_id, coalesce(provider_id, pv) AS provider_id
FROM transactions, m
