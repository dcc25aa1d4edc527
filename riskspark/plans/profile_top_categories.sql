-- Ten most frequent values of each string column with at most twenty values.
WITH l AS (UNPIVOT (SELECT COLUMNS(lambda c: c IN ('transaction_id', 'batch_id', 'account_id', 'subscription_id', 'customer_id',
                                                  'currency_code', 'provider_id', 'product_id', 'product_category', 'channel_id'))
                    FROM transactions)
           ON COLUMNS(*) INTO NAME column_name VALUE value),
vc AS (SELECT column_name, value, count(*) AS value_count FROM l GROUP BY ALL),
nd AS (SELECT column_name, count(*) AS n_distinct, sum(value_count) AS nn FROM vc GROUP BY column_name)
SELECT vc.column_name,
       CAST(row_number() OVER (PARTITION BY vc.column_name ORDER BY vc.value_count DESC, vc.value) AS INTEGER) AS rank,
       vc.value, vc.value_count, vc.value_count / nd.nn AS share
FROM vc JOIN nd ON vc.column_name = nd.column_name
WHERE nd.n_distinct <= 20
QUALIFY rank <= 10
