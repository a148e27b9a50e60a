-- The monthly report's seven summary metrics for the default month.
WITH b AS (
  SELECT count(*) FILTER (WHERE status = 'PAID') AS paid,
         count(*) FILTER (WHERE status IS NOT NULL AND status <> 'PAID') AS unpaid,
         coalesce(sum(amount) FILTER (WHERE status = 'PAID' AND strftime(payment_date, '%Y-%m') = '2026-12'), 0) AS revenue
  FROM bills),
c AS (SELECT count(*) AS n FROM customers),
e AS (SELECT coalesce(sum(amount), 0) AS spent FROM expenses WHERE strftime(expense_date, '%Y-%m') = '2026-12')
SELECT * FROM (
  SELECT 1 AS ordinal, 'Total Customers' AS metric, CAST(n AS DECIMAL(28,2)) AS value FROM c
  UNION ALL SELECT 2, 'Paid Bills', paid FROM b
  UNION ALL SELECT 3, 'Unpaid Bills', unpaid FROM b
  UNION ALL SELECT 4, 'Revenue (This Month)', revenue FROM b
  UNION ALL SELECT 5, 'Expenses (This Month)', spent FROM e
  UNION ALL SELECT 6, 'Net Profit', revenue - spent FROM b, e
  UNION ALL SELECT 7, 'ARPU', CASE WHEN n = 0 THEN 0 ELSE round_even(CAST(revenue AS DECIMAL(38,10)) / n, 2) END FROM b, c)
ORDER BY ordinal
