-- Customers not exactly ACTIVE who still have open bills.
SELECT c.id AS customer_id, c.name, c.status, count(*) AS open_bills, coalesce(sum(b.amount), 0) AS open_amount
FROM customers c JOIN bills b ON b.customer_id = c.id
WHERE (c.status IS NULL OR c.status <> 'ACTIVE') AND (b.status IS NULL OR upper(b.status) <> 'PAID')
GROUP BY 1, 2, 3
