-- One row per transaction id (copies are identical rows).
SELECT DISTINCT ON (transaction_id) * FROM transactions
