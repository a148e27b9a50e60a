-- Bills exactly PAID in the default month, of existing customers, then a TOTAL row.
WITH d AS (
  SELECT CAST(b.id AS VARCHAR) AS bill_id, c.name AS customer, b.bill_month, b.amount,
         strftime(b.payment_date, '%Y-%m-%d %H:%M:%S') AS payment_date
  FROM bills b JOIN customers c ON b.customer_id = c.id
  WHERE b.status = 'PAID' AND strftime(b.payment_date, '%Y-%m') = '2026-12')
SELECT *, false AS is_total FROM d
UNION ALL
SELECT NULL, NULL, 'TOTAL', coalesce(sum(amount), 0), NULL, true FROM d
