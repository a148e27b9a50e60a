-- Income, expense and profit per month present on either side.
WITH inc AS (
  SELECT strftime(payment_date, '%Y-%m') AS month, coalesce(sum(amount), 0) AS income
  FROM (SELECT DISTINCT * FROM ledger_entries) WHERE payment_date IS NOT NULL GROUP BY 1),
exp AS (
  SELECT strftime(expense_date, '%Y-%m') AS month, coalesce(sum(amount), 0) AS expense
  FROM expenses WHERE expense_date IS NOT NULL GROUP BY 1)
SELECT coalesce(inc.month, exp.month) AS month,
       coalesce(income, 0) AS income, coalesce(expense, 0) AS expense,
       coalesce(income, 0) - coalesce(expense, 0) AS profit
FROM inc FULL OUTER JOIN exp ON inc.month = exp.month
ORDER BY month
