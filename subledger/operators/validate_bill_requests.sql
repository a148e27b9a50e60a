-- First failing rule of every bill request.
SELECT seq, op, CASE
  WHEN op = 'create' AND (customer_id IS NULL OR customer_id = 0 OR amount IS NULL OR amount = ''
                          OR due_date IS NULL OR due_date = '') THEN 'Select customer, enter amount & due date'
  WHEN op <> 'create' AND (amount IS NULL OR amount = '' OR due_date IS NULL OR due_date = '') THEN 'Amount and Due Date required'
  WHEN NOT coalesce(regexp_matches(regexp_replace(amount, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND abs(round(TRY_CAST(regexp_replace(amount, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS DECIMAL(38,10)), 2)) < 1e16, false) THEN 'Amount must be a number' END AS error
FROM bill_requests
