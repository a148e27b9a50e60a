-- All expenses, newest expense_date first, undated last, then by id.
SELECT id, category, description, amount, payment_method, expense_date FROM expenses
ORDER BY expense_date DESC NULLS LAST, id
