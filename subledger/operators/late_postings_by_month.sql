-- Amounts recorded after their month ended, per month and source.
SELECT strftime(payment_date, '%Y-%m') AS month, 'ledger' AS source, count(*) AS rows, coalesce(sum(amount), 0) AS amount
FROM (SELECT DISTINCT * FROM ledger_entries)
WHERE payment_date IS NOT NULL AND created_at IS NOT NULL
  AND strftime(created_at, '%Y-%m') > strftime(payment_date, '%Y-%m')
GROUP BY 1
UNION ALL
SELECT strftime(expense_date, '%Y-%m'), 'expenses', count(*), coalesce(sum(amount), 0)
FROM expenses
WHERE expense_date IS NOT NULL AND created_at IS NOT NULL
  AND strftime(created_at, '%Y-%m') > strftime(expense_date, '%Y-%m')
GROUP BY 1
