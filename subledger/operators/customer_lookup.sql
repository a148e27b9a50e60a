-- Customers named by request ids.
SELECT * FROM customers WHERE id IN (SELECT id FROM customer_requests WHERE id IS NOT NULL)
