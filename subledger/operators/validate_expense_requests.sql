-- First failing rule of every add or update expense request.
SELECT seq, op, CASE
  WHEN category IS NULL OR category = '' OR amount IS NULL OR amount = '' THEN 'Category & Amount required'
  WHEN NOT coalesce(regexp_matches(regexp_replace(amount, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND abs(round(TRY_CAST(regexp_replace(amount, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS DECIMAL(38,10)), 2)) < 1e16, false) THEN 'Invalid amount' END AS error
FROM expense_requests WHERE op IN ('add', 'update')
