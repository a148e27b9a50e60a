-- One day's ledger income, expense and profit, for the default as_of day.
WITH i AS (SELECT coalesce(sum(amount), 0) AS income FROM (SELECT DISTINCT * FROM ledger_entries)
           WHERE CAST(payment_date AS DATE) = DATE '2026-12-20'),
     e AS (SELECT coalesce(sum(amount), 0) AS expense FROM expenses WHERE expense_date = DATE '2026-12-20')
SELECT DATE '2026-12-20' AS day, income, expense, income - expense AS profit FROM i, e
