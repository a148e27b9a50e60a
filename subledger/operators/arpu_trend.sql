-- Monthly ledger income over today's exactly-ACTIVE count.
WITH inc AS (
  SELECT strftime(payment_date, '%Y-%m') AS month, coalesce(sum(amount), 0) AS income
  FROM (SELECT DISTINCT * FROM ledger_entries) WHERE payment_date IS NOT NULL GROUP BY 1),
n AS (SELECT count(*) AS active FROM customers WHERE status = 'ACTIVE')
SELECT month, CAST(income AS DOUBLE) / active AS arpu FROM inc, n WHERE active > 0 ORDER BY month
