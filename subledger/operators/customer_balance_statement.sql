-- Billed, paid, outstanding and open bills per customer.
SELECT c.id AS customer_id,
       coalesce(sum(b.amount), 0) AS billed,
       coalesce(sum(b.amount) FILTER (WHERE upper(b.status) = 'PAID'), 0) AS paid,
       coalesce(sum(b.amount), 0) - coalesce(sum(b.amount) FILTER (WHERE upper(b.status) = 'PAID'), 0) AS outstanding,
       count(b.id) FILTER (WHERE b.status IS NULL OR upper(b.status) <> 'PAID') AS open_bills
FROM customers c LEFT JOIN bills b ON b.customer_id = c.id
GROUP BY 1
