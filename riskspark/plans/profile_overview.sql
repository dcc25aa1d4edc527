-- Column position, Spark type name, non-null count and table size.
WITH c AS (SELECT count(*) AS n, count(COLUMNS(*)) FROM transactions),
u AS (UNPIVOT (SELECT * EXCLUDE (n) FROM c) ON COLUMNS(*) INTO NAME column_name VALUE non_null),
t AS (
    SELECT column_name, ordinal_position AS position,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                          WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                          ELSE lower(data_type) END AS data_type
    FROM information_schema.columns WHERE table_name = 'transactions'
)
SELECT u.column_name, CAST(t.position AS INTEGER) AS position, t.data_type, u.non_null, (SELECT n FROM c) AS total_rows,
       CAST((SELECT count(*) FROM t) AS INTEGER) AS total_columns
FROM u JOIN t ON u.column_name = t.column_name
