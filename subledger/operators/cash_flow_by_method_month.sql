-- Money in and out per month and normalised payment method.
WITH i AS (
  SELECT strftime(payment_date, '%Y-%m') AS month, nullif(lower(regexp_replace(payment_method, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g')), '') AS method_key,
         coalesce(sum(amount), 0) AS inflow
  FROM (SELECT DISTINCT * FROM ledger_entries) WHERE payment_date IS NOT NULL GROUP BY 1, 2),
o AS (
  SELECT strftime(expense_date, '%Y-%m') AS month, nullif(lower(regexp_replace(payment_method, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g')), '') AS method_key,
         coalesce(sum(amount), 0) AS outflow
  FROM expenses WHERE expense_date IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(i.month, o.month) AS month, coalesce(i.method_key, o.method_key) AS method_key,
       coalesce(inflow, 0) AS inflow, coalesce(outflow, 0) AS outflow, coalesce(inflow, 0) - coalesce(outflow, 0) AS net
FROM i FULL OUTER JOIN o ON i.month = o.month AND i.method_key IS NOT DISTINCT FROM o.method_key
