-- Imputed, scaled and one-hot encoded feature vector of each transaction row.
WITH t AS (
    SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
           transaction_start_time AT TIME ZONE 'UTC' AS ts
    FROM transactions
), snap AS (SELECT max(ts) AS s FROM t),
c AS (
    SELECT customer_id,
           coalesce(sum(amt), 0.0) AS total_amount,
           avg(amt) AS avg_amount,
           coalesce(stddev_samp(amt), 0.0) AS std_amount,
           count(amt) AS transaction_count,
           count(*) AS frequency,
           CAST(floor((epoch_us((SELECT s FROM snap)) - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS recency
    FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id
)
, r AS (SELECT t.transaction_id, t.customer_id, c.recency, c.frequency, c.total_amount, c.avg_amount,
       c.std_amount, c.transaction_count,
       CAST(hour(t.ts) AS INTEGER) AS transaction_hour, CAST(day(t.ts) AS INTEGER) AS transaction_day,
       t.product_category, t.channel_id, t.provider_id
FROM t JOIN c ON t.customer_id = c.customer_id)
, md AS (SELECT quantile_cont(CAST(recency AS DOUBLE), 0.5) AS md_recency, quantile_cont(CAST(frequency AS DOUBLE), 0.5) AS md_frequency, quantile_cont(CAST(total_amount AS DOUBLE), 0.5) AS md_total_amount, quantile_cont(CAST(avg_amount AS DOUBLE), 0.5) AS md_avg_amount, quantile_cont(CAST(std_amount AS DOUBLE), 0.5) AS md_std_amount, quantile_cont(CAST(transaction_count AS DOUBLE), 0.5) AS md_transaction_count, quantile_cont(CAST(transaction_hour AS DOUBLE), 0.5) AS md_transaction_hour, quantile_cont(CAST(transaction_day AS DOUBLE), 0.5) AS md_transaction_day FROM r),
mo AS (SELECT (SELECT product_category FROM r WHERE product_category IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS mo_product_category,
       (SELECT channel_id FROM r WHERE channel_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS mo_channel_id,
       (SELECT provider_id FROM r WHERE provider_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS mo_provider_id),
cl AS (SELECT list_sort(list(DISTINCT product_category) FILTER (WHERE product_category IS NOT NULL)) AS cat_product_category, list_sort(list(DISTINCT channel_id) FILTER (WHERE channel_id IS NOT NULL)) AS cat_channel_id, list_sort(list(DISTINCT provider_id) FILTER (WHERE provider_id IS NOT NULL)) AS cat_provider_id FROM r),
i AS (SELECT transaction_id, customer_id, coalesce(CAST(recency AS DOUBLE), md_recency) AS recency, coalesce(CAST(frequency AS DOUBLE), md_frequency) AS frequency, coalesce(CAST(total_amount AS DOUBLE), md_total_amount) AS total_amount, coalesce(CAST(avg_amount AS DOUBLE), md_avg_amount) AS avg_amount, coalesce(CAST(std_amount AS DOUBLE), md_std_amount) AS std_amount, coalesce(CAST(transaction_count AS DOUBLE), md_transaction_count) AS transaction_count, coalesce(CAST(transaction_hour AS DOUBLE), md_transaction_hour) AS transaction_hour, coalesce(CAST(transaction_day AS DOUBLE), md_transaction_day) AS transaction_day, coalesce(product_category, mo_product_category) AS product_category, coalesce(channel_id, mo_channel_id) AS channel_id, coalesce(provider_id, mo_provider_id) AS provider_id FROM r, md, mo),
st AS (SELECT avg(recency) AS mu_recency, stddev_pop(recency) AS sd_recency, avg(frequency) AS mu_frequency, stddev_pop(frequency) AS sd_frequency, avg(total_amount) AS mu_total_amount, stddev_pop(total_amount) AS sd_total_amount, avg(avg_amount) AS mu_avg_amount, stddev_pop(avg_amount) AS sd_avg_amount, avg(std_amount) AS mu_std_amount, stddev_pop(std_amount) AS sd_std_amount, avg(transaction_count) AS mu_transaction_count, stddev_pop(transaction_count) AS sd_transaction_count, avg(transaction_hour) AS mu_transaction_hour, stddev_pop(transaction_hour) AS sd_transaction_hour, avg(transaction_day) AS mu_transaction_day, stddev_pop(transaction_day) AS sd_transaction_day FROM i)
SELECT transaction_id, customer_id, list_concat([CASE WHEN sd_recency = 0 THEN 0.0 ELSE (recency - mu_recency) / sd_recency END, CASE WHEN sd_frequency = 0 THEN 0.0 ELSE (frequency - mu_frequency) / sd_frequency END, CASE WHEN sd_total_amount = 0 THEN 0.0 ELSE (total_amount - mu_total_amount) / sd_total_amount END, CASE WHEN sd_avg_amount = 0 THEN 0.0 ELSE (avg_amount - mu_avg_amount) / sd_avg_amount END, CASE WHEN sd_std_amount = 0 THEN 0.0 ELSE (std_amount - mu_std_amount) / sd_std_amount END, CASE WHEN sd_transaction_count = 0 THEN 0.0 ELSE (transaction_count - mu_transaction_count) / sd_transaction_count END, CASE WHEN sd_transaction_hour = 0 THEN 0.0 ELSE (transaction_hour - mu_transaction_hour) / sd_transaction_hour END, CASE WHEN sd_transaction_day = 0 THEN 0.0 ELSE (transaction_day - mu_transaction_day) / sd_transaction_day END], list_transform(cat_product_category, lambda x: CASE WHEN x = i.product_category THEN 1.0 ELSE 0.0 END), list_transform(cat_channel_id, lambda x: CASE WHEN x = i.channel_id THEN 1.0 ELSE 0.0 END), list_transform(cat_provider_id, lambda x: CASE WHEN x = i.provider_id THEN 1.0 ELSE 0.0 END)) AS features
FROM i, st, cl
