-- The 100 customers with the largest paid bill totals.
WITH t AS (
  SELECT c.id AS customer_id, c.name, sum(b.amount) AS paid_total
  FROM customers c JOIN bills b ON b.customer_id = c.id
  WHERE upper(b.status) = 'PAID' AND b.amount IS NOT NULL
  GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY paid_total DESC, customer_id) AS INTEGER) AS rank, customer_id, name, paid_total
FROM t ORDER BY paid_total DESC, customer_id LIMIT 100
