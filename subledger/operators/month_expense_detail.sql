-- Expenses dated in the default month, then a TOTAL row.
WITH d AS (
  SELECT CAST(id AS VARCHAR) AS id, category, description, amount, payment_method,
         CAST(expense_date AS VARCHAR) AS expense_date
  FROM expenses WHERE strftime(expense_date, '%Y-%m') = '2026-12')
SELECT *, false AS is_total FROM d
UNION ALL
SELECT NULL, NULL, 'TOTAL', coalesce(sum(amount), 0), NULL, NULL, true FROM d
