-- Customer features over the accepted, typed landing lines.
WITH l AS (SELECT DISTINCT ON (source_file, line_number) * FROM txn_landing),
c AS (
    SELECT source_file, line_number,
           CASE WHEN trim(COLUMNS(* EXCLUDE (source_file, line_number))) = ''
                  OR COLUMNS(* EXCLUDE (source_file, line_number)) IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
                THEN NULL ELSE COLUMNS(* EXCLUDE (source_file, line_number)) END
    FROM l
),
p AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(transaction_start_time), '\d{4}-\d{2}-\d{2}')
                  THEN try_cast(trim(transaction_start_time) || ' 00:00:00' AS TIMESTAMP)
             WHEN regexp_full_match(trim(transaction_start_time), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?')
                  THEN try_cast(substr(trim(transaction_start_time), 1, 10) || ' ' || substr(trim(transaction_start_time), 12, 8)
                                || coalesce('.' || nullif(regexp_extract(trim(transaction_start_time), '\.(\d+)', 1), ''), '') AS TIMESTAMP)
        END AS ts,
        CASE WHEN regexp_full_match(trim(amount), '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN CAST(trim(amount) AS DOUBLE) END AS amt,
        CASE WHEN regexp_full_match(trim(value), '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN CAST(trim(value) AS DOUBLE) END AS val,
        CASE WHEN regexp_full_match(trim(country_code), '[+-]?\d+') THEN try_cast(trim(country_code) AS INTEGER) END AS cc,
        CASE WHEN regexp_full_match(trim(pricing_strategy), '[+-]?\d+') THEN try_cast(trim(pricing_strategy) AS INTEGER) END AS ps,
        CASE WHEN regexp_full_match(trim(fraud_result), '[+-]?\d+') THEN try_cast(trim(fraud_result) AS INTEGER) END AS fr
    FROM c
),
a AS (
    SELECT customer_id, amt, ts FROM p
    WHERE (transaction_start_time IS NULL OR ts IS NOT NULL) AND (amount IS NULL OR amt IS NOT NULL)
      AND (value IS NULL OR val IS NOT NULL) AND (country_code IS NULL OR cc IS NOT NULL)
      AND (pricing_strategy IS NULL OR ps IS NOT NULL) AND (fraud_result IS NULL OR fr IS NOT NULL)
), snap AS (SELECT max(ts) AS s FROM a)
SELECT customer_id,
       coalesce(sum(amt), 0.0) AS total_amount,
       avg(amt) AS avg_amount,
       coalesce(stddev_samp(amt), 0.0) AS std_amount,
       count(amt) AS transaction_count,
       count(*) AS frequency,
       CAST(floor((epoch_us((SELECT s FROM snap)) - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS recency
FROM a
WHERE customer_id IS NOT NULL
GROUP BY customer_id
