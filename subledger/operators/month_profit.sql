-- One month's ledger income, expense and profit, for the default month.
WITH i AS (SELECT coalesce(sum(amount), 0) AS income FROM (SELECT DISTINCT * FROM ledger_entries)
           WHERE strftime(payment_date, '%Y-%m') = '2026-12'),
     e AS (SELECT coalesce(sum(amount), 0) AS expense FROM expenses WHERE strftime(expense_date, '%Y-%m') = '2026-12')
SELECT '2026-12' AS month, income, expense, income - expense AS profit FROM i, e
