-- Customers whose status is exactly ACTIVE, with their monthly amount.
SELECT id, monthly_amount FROM customers WHERE status = 'ACTIVE'
