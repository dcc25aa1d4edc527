-- Valid requests scored with the current promoted logistic model.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, body FROM score_requests),
f AS (
    SELECT request_id, body, json_type(body, '$.customer_id') AS cid_type,
           json_type(body, '$.recency') AS r_type, json_extract_string(body, '$.recency') AS r_text,
           json_type(body, '$.frequency') AS f_type, json_extract_string(body, '$.frequency') AS f_text,
           json_type(body, '$.monetary_total') AS m_type, json_extract_string(body, '$.monetary_total') AS m_text
    FROM (SELECT request_id, CASE WHEN json_valid(body) THEN body END AS body FROM r)
    WHERE json_type(body) = 'OBJECT'
),
v AS (
    SELECT request_id,
        CASE WHEN cid_type = 'VARCHAR' THEN json_extract_string(body, '$.customer_id') ELSE 'CUSTOMER_001' END AS customer_id,
        cid_type,
        CASE WHEN r_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(r_text AS DOUBLE)
             WHEN r_type = 'VARCHAR' AND regexp_full_match(trim(r_text), '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN try_cast(trim(r_text) AS DOUBLE) END AS recency,
        CASE WHEN f_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(f_text AS DOUBLE)
             WHEN f_type = 'VARCHAR' AND regexp_full_match(trim(f_text), '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN try_cast(trim(f_text) AS DOUBLE) END AS frequency,
        CASE WHEN m_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(m_text AS DOUBLE)
             WHEN m_type = 'VARCHAR' AND regexp_full_match(trim(m_text), '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN try_cast(trim(m_text) AS DOUBLE) END AS monetary_total
    FROM f
),
ok AS (
    SELECT * FROM v
    WHERE (cid_type IS NULL OR cid_type IN ('VARCHAR', 'NULL'))
      AND recency IS NOT NULL AND frequency IS NOT NULL AND monetary_total IS NOT NULL
),
m AS (
    SELECT run_id, feature_names, intercept, coefficients FROM model_registry
    WHERE status = 'promoted' AND intercept IS NOT NULL AND coefficients IS NOT NULL
    ORDER BY trained_at DESC, run_id DESC LIMIT 1
),
s AS (
    SELECT ok.request_id, ok.customer_id, m.run_id,
           1 / (1 + exp(-(m.intercept
               + m.coefficients[1] * CASE m.feature_names[1] WHEN 'recency' THEN ok.recency WHEN 'frequency' THEN ok.frequency ELSE ok.monetary_total END
               + m.coefficients[2] * CASE m.feature_names[2] WHEN 'recency' THEN ok.recency WHEN 'frequency' THEN ok.frequency ELSE ok.monetary_total END
               + m.coefficients[3] * CASE m.feature_names[3] WHEN 'recency' THEN ok.recency WHEN 'frequency' THEN ok.frequency ELSE ok.monetary_total END))) AS p
    FROM ok, m
)
SELECT request_id, customer_id, CAST(p >= 0.5 AS INTEGER) AS is_high_risk,
       round_even(p, 4) AS risk_probability,
       CASE WHEN p >= 0.5 THEN 'high' ELSE 'low' END AS risk_level, run_id AS model_version
FROM s
