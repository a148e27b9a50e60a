-- Dashboard figures for the default as_of.
WITH reg AS (SELECT b.* FROM bills b JOIN customers c ON b.customer_id = c.id),
k AS (SELECT count(*) FILTER (WHERE upper(status) = 'PAID') AS paid_bills,
             count(*) FILTER (WHERE upper(status) = 'UNPAID') AS unpaid_bills,
             coalesce(sum(CASE WHEN upper(status) = 'PAID' THEN coalesce(amount, 0) END), 0) AS total_revenue
      FROM reg),
i AS (SELECT coalesce(sum(amount), 0) AS income FROM (SELECT DISTINCT * FROM ledger_entries) WHERE strftime(payment_date, '%Y-%m') = '2026-12'),
n AS (SELECT count(*) AS active FROM customers WHERE status = 'ACTIVE')
SELECT (SELECT count(*) FROM customers) AS total_customers, paid_bills, unpaid_bills, total_revenue,
       CASE WHEN active = 0 THEN 0 ELSE round_even(CAST(income AS DECIMAL(38,10)) / active, 2) END AS arpu
FROM k, i, n
