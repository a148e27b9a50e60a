-- Customers with more than one bill in a bill month.
SELECT customer_id, bill_month, count(*) AS bills, count(*) FILTER (WHERE status = 'PAID') AS paid_bills
FROM bills WHERE customer_id IS NOT NULL AND bill_month IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
