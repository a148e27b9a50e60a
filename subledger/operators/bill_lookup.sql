-- Core fields of bills named by payment requests.
SELECT id, customer_id, bill_month, amount, due_date, status FROM bills
WHERE id IN (SELECT bill_id FROM payment_requests WHERE bill_id IS NOT NULL)
