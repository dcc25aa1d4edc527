-- Missing values (null, or NaN in float columns) per column, largest first.
WITH c AS (
    SELECT count(*) AS n,
           count(*) - count(COLUMNS(* EXCLUDE (amount, value))),
           count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS amount,
           count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS value
    FROM transactions
), u AS (UNPIVOT (SELECT * EXCLUDE (n) FROM c) ON COLUMNS(*) INTO NAME column_name VALUE missing_count)
SELECT column_name, missing_count, 100.0 * missing_count / (SELECT n FROM c) AS missing_percent,
       CAST(row_number() OVER (ORDER BY missing_count DESC, column_name) AS INTEGER) AS rank
FROM u WHERE missing_count > 0
