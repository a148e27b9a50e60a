WITH entries AS (SELECT DISTINCT ON (id) * FROM ledger_entries),
items AS (
    SELECT created_at AS moment, 'receivables' AS debited, 'sales' AS credited, amount FROM bills
    UNION ALL
    SELECT coalesce(payment_date, date, created_at), 'money', CASE WHEN bill_id IS NULL THEN 'other_income' ELSE 'receivables' END, amount FROM entries
    UNION ALL
    SELECT coalesce(expense_date, created_at), 'expenses', 'money', amount FROM expenses
),
lines AS (
    SELECT strftime(moment, '%Y-%m') AS month, debited AS account, amount AS debit, 0 AS credit FROM items WHERE amount IS NOT NULL
    UNION ALL
    SELECT strftime(moment, '%Y-%m'), credited, 0, amount FROM items WHERE amount IS NOT NULL
),
sums AS (SELECT month, account, sum(debit) AS debit, sum(credit) AS credit FROM lines GROUP BY month, account)
SELECT month, account, debit, credit, sum(debit - credit) OVER (PARTITION BY account ORDER BY month NULLS FIRST) AS balance FROM sums
