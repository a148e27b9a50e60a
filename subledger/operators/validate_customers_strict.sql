-- Strict-rule error of every add or update customer request.
WITH t AS (
  SELECT seq, coalesce(regexp_replace(name, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '') AS n, coalesce(regexp_replace(phone, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '') AS p,
         coalesce(regexp_replace(email, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '') AS e, coalesce(regexp_replace(amount, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '') AS a
  FROM customer_requests WHERE op IN ('add', 'update'))
SELECT seq, CASE
  WHEN n = '' THEN 'Name is required'
  WHEN NOT regexp_matches(p, '^\p{Nd}{10}$') THEN 'Phone must be exactly 10 digits'
  WHEN e <> '' AND NOT regexp_matches(e, '^[\p{L}\p{N}\p{M}_.-]+@[\p{L}\p{N}\p{M}_.-]+\.[\p{L}\p{N}\p{M}_]+$') THEN 'Invalid email format'
  WHEN a = '' THEN 'Amount is required'
  WHEN NOT coalesce(regexp_matches(regexp_replace(a, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND abs(round(TRY_CAST(regexp_replace(a, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS DECIMAL(38,10)), 2)) < 1e16, false) THEN 'Amount must be a number' END AS error
FROM t
