-- Rejected landing lines with the first failing check and its raw text.
WITH l AS (SELECT DISTINCT ON (source_file, line_number) * FROM txn_landing),
c AS (
    SELECT source_file, line_number,
           CASE WHEN trim(COLUMNS(* EXCLUDE (source_file, line_number))) = ''
                  OR COLUMNS(* EXCLUDE (source_file, line_number)) IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
                THEN NULL ELSE COLUMNS(* EXCLUDE (source_file, line_number)) END
    FROM l
),
p AS (
    SELECT c.source_file, c.line_number,
        l.transaction_start_time AS raw_time, l.amount AS raw_amount, l.value AS raw_value_text,
        l.country_code AS raw_cc, l.pricing_strategy AS raw_ps, l.fraud_result AS raw_fr,
        c.transaction_start_time IS NULL OR (
            CASE WHEN regexp_full_match(trim(c.transaction_start_time), '\d{4}-\d{2}-\d{2}')
                      THEN try_cast(trim(c.transaction_start_time) || ' 00:00:00' AS TIMESTAMP)
                 WHEN regexp_full_match(trim(c.transaction_start_time), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?')
                      THEN try_cast(substr(trim(c.transaction_start_time), 1, 10) || ' ' || substr(trim(c.transaction_start_time), 12, 8)
                                    || coalesce('.' || nullif(regexp_extract(trim(c.transaction_start_time), '\.(\d+)', 1), ''), '') AS TIMESTAMP)
            END) IS NOT NULL AS ok_time,
        c.amount IS NULL OR regexp_full_match(trim(c.amount), '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') AS ok_amount,
        c.value IS NULL OR regexp_full_match(trim(c.value), '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') AS ok_value,
        c.country_code IS NULL OR (regexp_full_match(trim(c.country_code), '[+-]?\d+') AND try_cast(trim(c.country_code) AS INTEGER) IS NOT NULL) AS ok_cc,
        c.pricing_strategy IS NULL OR (regexp_full_match(trim(c.pricing_strategy), '[+-]?\d+') AND try_cast(trim(c.pricing_strategy) AS INTEGER) IS NOT NULL) AS ok_ps,
        c.fraud_result IS NULL OR (regexp_full_match(trim(c.fraud_result), '[+-]?\d+') AND try_cast(trim(c.fraud_result) AS INTEGER) IS NOT NULL) AS ok_fr
    FROM c JOIN l ON c.source_file = l.source_file AND c.line_number = l.line_number
)
SELECT source_file, line_number,
       CASE WHEN NOT ok_time THEN 'bad_time' WHEN NOT ok_amount THEN 'bad_amount'
            WHEN NOT ok_value THEN 'bad_value' ELSE 'bad_integer' END AS reason,
       CASE WHEN NOT ok_time THEN raw_time WHEN NOT ok_amount THEN raw_amount
            WHEN NOT ok_value THEN raw_value_text WHEN NOT ok_cc THEN raw_cc
            WHEN NOT ok_ps THEN raw_ps ELSE raw_fr END AS raw_value
FROM p
WHERE NOT (ok_time AND ok_amount AND ok_value AND ok_cc AND ok_ps AND ok_fr)
