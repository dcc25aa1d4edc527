-- Rows whose amount lies strictly outside the 1.5 IQR fences.
WITH v AS (SELECT amount AS x FROM transactions WHERE amount IS NOT NULL AND NOT isnan(amount)),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v)
SELECT t.* FROM transactions t, q
WHERE t.amount IS NOT NULL AND NOT isnan(t.amount)
  AND (t.amount < q.q1 - 1.5 * (q.q3 - q.q1) OR t.amount > q.q3 + 1.5 * (q.q3 - q.q1))
