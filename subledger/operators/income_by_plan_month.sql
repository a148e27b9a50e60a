-- Ledger income per month and the paying customer's current plan.
SELECT strftime(e.payment_date, '%Y-%m') AS month, c.plan_name,
       coalesce(sum(e.amount), 0) AS income, count(*) AS entries
FROM (SELECT DISTINCT * FROM ledger_entries) e LEFT JOIN bills b ON e.bill_id = b.id LEFT JOIN customers c ON b.customer_id = c.id
WHERE e.payment_date IS NOT NULL
GROUP BY 1, 2
