-- Paid amounts per bill month over bills of existing customers.
SELECT b.bill_month, sum(b.amount) AS revenue
FROM bills b JOIN customers c ON b.customer_id = c.id
WHERE upper(b.status) = 'PAID' AND b.amount IS NOT NULL AND b.bill_month IS NOT NULL
GROUP BY 1 ORDER BY 1
