-- Bills whose customer is NULL or missing.
SELECT id, customer_id, bill_month, amount, status FROM bills b
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = b.customer_id)
