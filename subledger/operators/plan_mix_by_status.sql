-- Customers and monthly amounts per plan and status.
SELECT plan_name, status, count(*) AS customers, coalesce(sum(monthly_amount), 0) AS monthly_total
FROM customers GROUP BY 1, 2
