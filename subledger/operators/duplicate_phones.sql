-- Add requests paired with existing customers holding exactly the same phone.
SELECT r.seq, c.id AS customer_id, c.name
FROM customer_requests r JOIN customers c ON r.phone = c.phone
WHERE r.op = 'add'
