-- Transactions whose value is not |amount| (beyond half a cent).
SELECT DISTINCT transaction_id, customer_id, amount, value, value - abs(amount) AS difference
FROM transactions
WHERE amount IS NOT NULL AND NOT isnan(amount) AND value IS NOT NULL AND NOT isnan(value)
  AND abs(abs(amount) - value) > 0.005
