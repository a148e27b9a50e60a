-- Each month's ledger income against the previous calendar month.
WITH inc AS (
  SELECT strftime(payment_date, '%Y-%m') AS month, coalesce(sum(amount), 0) AS income
  FROM (SELECT DISTINCT * FROM ledger_entries) WHERE payment_date IS NOT NULL GROUP BY 1)
SELECT a.month, a.income, coalesce(b.income, 0) AS prev_income,
       CASE WHEN coalesce(b.income, 0) <> 0
            THEN round_even(CAST((a.income - b.income) AS DECIMAL(38,6)) * 100 / CAST(b.income AS DECIMAL(38,6)), 2)
       END::DOUBLE AS growth_pct
FROM inc a LEFT JOIN inc b
  ON b.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
ORDER BY a.month
