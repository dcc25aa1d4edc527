-- Parsed features or the first validation error of each distinct request.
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
)
SELECT request_id,
       CASE WHEN error IN ('invalid_json', 'bad_customer_id') THEN NULL
            WHEN cid_type = 'VARCHAR' THEN cid ELSE 'CUSTOMER_001' END AS customer_id,
       CASE WHEN error IS NULL THEN r END AS recency,
       CASE WHEN error IS NULL THEN fr END AS frequency,
       CASE WHEN error IS NULL THEN m END AS monetary_total,
       error, field
FROM e
