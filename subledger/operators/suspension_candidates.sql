-- ACTIVE customers with at least two overdue open bills at the default as_of.
SELECT c.id AS customer_id, c.name, count(*) AS overdue_bills, coalesce(sum(b.amount), 0) AS overdue_amount,
       min(b.due_date) AS oldest_due
FROM customers c JOIN bills b ON b.customer_id = c.id
WHERE c.status = 'ACTIVE' AND (b.status IS NULL OR upper(b.status) <> 'PAID') AND b.due_date < DATE '2026-12-20'
GROUP BY 1, 2 HAVING count(*) >= 2
