-- Population stability of valid requests against the customers, per feature and decile bin.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, body FROM score_requests),
j AS (
    SELECT request_id, jb AS body, coalesce(json_type(jb) = 'OBJECT', false) AS is_object
    FROM (SELECT request_id, CASE WHEN json_valid(body) THEN body END AS jb FROM r)
),
f AS (
    SELECT request_id, is_object,
           CASE WHEN is_object THEN json_type(body, '$.customer_id') END AS cid_type,
           CASE WHEN is_object THEN json_extract_string(body, '$.customer_id') END AS cid,
           CASE WHEN is_object THEN json_type(body, '$.recency') END AS r_type,
           CASE WHEN is_object THEN json_extract_string(body, '$.recency') END AS r_text,
           CASE WHEN is_object THEN json_type(body, '$.frequency') END AS f_type,
           CASE WHEN is_object THEN json_extract_string(body, '$.frequency') END AS f_text,
           CASE WHEN is_object THEN json_type(body, '$.monetary_total') END AS m_type,
           CASE WHEN is_object THEN json_extract_string(body, '$.monetary_total') END AS m_text
    FROM j
),
v AS (
    SELECT *,
        CASE WHEN r_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(r_text AS DOUBLE)
             WHEN r_type = 'VARCHAR' AND regexp_full_match(trim(r_text), '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN try_cast(trim(r_text) AS DOUBLE) END AS r,
        CASE WHEN f_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(f_text AS DOUBLE)
             WHEN f_type = 'VARCHAR' AND regexp_full_match(trim(f_text), '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN try_cast(trim(f_text) AS DOUBLE) END AS fr,
        CASE WHEN m_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(m_text AS DOUBLE)
             WHEN m_type = 'VARCHAR' AND regexp_full_match(trim(m_text), '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN try_cast(trim(m_text) AS DOUBLE) END AS m
    FROM f
),
e AS (
    SELECT *,
        CASE WHEN NOT is_object THEN 'invalid_json'
             WHEN cid_type IS NOT NULL AND cid_type NOT IN ('VARCHAR', 'NULL') THEN 'bad_customer_id'
             WHEN r_type IS NULL OR r_type = 'NULL' THEN 'missing_field'
             WHEN r IS NULL THEN 'not_a_number'
             WHEN f_type IS NULL OR f_type = 'NULL' THEN 'missing_field'
             WHEN fr IS NULL THEN 'not_a_number'
             WHEN m_type IS NULL OR m_type = 'NULL' THEN 'missing_field'
             WHEN m IS NULL THEN 'not_a_number' END AS error,
        CASE WHEN NOT is_object OR (cid_type IS NOT NULL AND cid_type NOT IN ('VARCHAR', 'NULL')) THEN NULL
             WHEN r_type IS NULL OR r_type = 'NULL' OR r IS NULL THEN 'recency'
             WHEN f_type IS NULL OR f_type = 'NULL' OR fr IS NULL THEN 'frequency'
             WHEN m_type IS NULL OR m_type = 'NULL' OR m IS NULL THEN 'monetary_total' END AS field
    FROM v
),
q AS (
    SELECT request_id, r AS recency, fr AS frequency, m AS monetary_total FROM e WHERE error IS NULL
), t AS (
    SELECT customer_id, fraud_result, product_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
           transaction_start_time AT TIME ZONE 'UTC' AS ts
    FROM transactions
), snap AS (SELECT max(ts) AS s FROM t),
rfm AS (
    SELECT CAST(CAST(floor((epoch_us((SELECT s FROM snap)) - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS DOUBLE) AS recency,
           CAST(count(*) AS DOUBLE) AS frequency, abs(coalesce(sum(amt), 0.0)) AS monetary_total
    FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id
), customers AS (UNPIVOT rfm ON recency, frequency, monetary_total INTO NAME feature VALUE value),
requests AS (UNPIVOT (SELECT recency, frequency, monetary_total FROM q) ON recency, frequency, monetary_total INTO NAME feature VALUE value),
edges AS (
    SELECT feature, list_sort(list_distinct([round(x, 2) FOR x IN quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])])) AS ends
    FROM customers GROUP BY feature
), bins AS (
    SELECT feature, CAST(bin AS INTEGER) AS bin, CASE WHEN bin > 1 THEN ends[bin - 1] END AS lower,
           CASE WHEN bin <= len(ends) THEN ends[bin] END AS upper
    FROM (SELECT feature, ends, unnest(range(1, len(ends) + 2)) AS bin FROM edges)
), c AS (
    SELECT feature, 1 + len([x FOR x IN ends IF round(value, 2) > x]) AS bin, count(*) AS n
    FROM customers JOIN edges USING (feature) GROUP BY ALL
), a AS (
    SELECT feature, 1 + len([x FOR x IN ends IF round(value, 2) > x]) AS bin, count(*) AS n
    FROM requests JOIN edges USING (feature) GROUP BY ALL
), shares AS (
    SELECT bins.*, coalesce(c.n, 0) / sum(c.n) OVER (PARTITION BY feature) AS customer_share,
           coalesce(a.n, 0) / sum(a.n) OVER (PARTITION BY feature) AS request_share
    FROM bins LEFT JOIN c USING (feature, bin) LEFT JOIN a USING (feature, bin)
), drifts AS (
    SELECT *, (greatest(request_share, 0.0001) - greatest(customer_share, 0.0001))
              * ln(greatest(request_share, 0.0001) / greatest(customer_share, 0.0001)) AS drift
    FROM shares
)
SELECT *, sum(drift) OVER (PARTITION BY feature) AS feature_drift FROM drifts
