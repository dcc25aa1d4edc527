-- One slot per distinct value seen (sorted); null or unseen give all zeros.
WITH c AS (
    SELECT list_sort(list(DISTINCT product_category) FILTER (WHERE product_category IS NOT NULL)) AS pc,
           list_sort(list(DISTINCT channel_id) FILTER (WHERE channel_id IS NOT NULL)) AS ch,
           list_sort(list(DISTINCT provider_id) FILTER (WHERE provider_id IS NOT NULL)) AS pv
    FROM transactions
)
SELECT transaction_id,
       list_transform(pc, lambda x: CASE WHEN x = product_category THEN 1.0 ELSE 0.0 END) AS product_category_vec,
       list_transform(ch, lambda x: CASE WHEN x = channel_id THEN 1.0 ELSE 0.0 END) AS channel_id_vec,
       list_transform(pv, lambda x: CASE WHEN x = provider_id THEN 1.0 ELSE 0.0 END) AS provider_id_vec
FROM transactions, c
