-- Outcome per exactly-ACTIVE customer of the billing run for the default as_of month.
WITH m AS (SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE status IS DISTINCT FROM 'PAID') AS open
           FROM bills WHERE bill_month = '2026-12' GROUP BY 1)
SELECT c.id AS customer_id,
       CASE WHEN m.n IS NULL THEN 'inserted' WHEN m.open > 0 THEN 'updated' ELSE 'locked' END AS outcome
FROM customers c LEFT JOIN m ON m.customer_id = c.id
WHERE c.status = 'ACTIVE'
