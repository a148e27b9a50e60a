-- This month's ledger income over today's exactly-ACTIVE customers, for the default as_of.
WITH i AS (SELECT coalesce(sum(amount), 0) AS income FROM (SELECT DISTINCT * FROM ledger_entries)
           WHERE strftime(payment_date, '%Y-%m') = '2026-12'),
     n AS (SELECT count(*) AS active_customers FROM customers WHERE status = 'ACTIVE')
SELECT '2026-12' AS month, income, active_customers,
       CASE WHEN active_customers = 0 THEN 0
            ELSE round_even(CAST(income AS DECIMAL(38,10)) / active_customers, 2) END AS arpu
FROM i, n
