-- Distinct count per string column, with value counts where there are at most ten values.
WITH l AS (UNPIVOT (SELECT COLUMNS(lambda c: c IN ('transaction_id', 'batch_id', 'account_id', 'subscription_id', 'customer_id',
                                                  'currency_code', 'provider_id', 'product_id', 'product_category', 'channel_id'))
                    FROM transactions)
           ON COLUMNS(*) INTO NAME column_name VALUE value),
vc AS (SELECT column_name, value, count(*) AS value_count FROM l GROUP BY ALL),
nd AS (SELECT column_name, count(*) AS n_distinct FROM vc GROUP BY column_name)
SELECT nd.column_name, nd.n_distinct, vc.value, vc.value_count
FROM nd JOIN vc ON vc.column_name = nd.column_name WHERE nd.n_distinct <= 10
UNION ALL
SELECT column_name, n_distinct, NULL, NULL FROM nd WHERE n_distinct > 10
