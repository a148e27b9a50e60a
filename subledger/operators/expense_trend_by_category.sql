-- Monthly expenses per category key (stripped, lower-cased; empty is NULL).
SELECT strftime(expense_date, '%Y-%m') AS month,
       nullif(lower(regexp_replace(category, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g')), '') AS category_key,
       coalesce(sum(amount), 0) AS total, count(*) AS expenses
FROM expenses WHERE expense_date IS NOT NULL GROUP BY 1, 2
