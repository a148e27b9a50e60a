-- Basic-rule error of every add or update customer request.
SELECT seq, CASE
  WHEN name IS NULL OR name = '' THEN 'Name is required'
  WHEN NOT coalesce(regexp_matches(phone, '^\p{Nd}{10}$'), false) THEN 'Phone number must be exactly 10 digits'
  WHEN email IS NOT NULL AND email <> '' AND NOT (contains(email, '@') AND contains(email, '.')) THEN 'Invalid email format'
  WHEN NOT coalesce(regexp_matches(regexp_replace(amount, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND abs(round(TRY_CAST(regexp_replace(amount, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS DECIMAL(38,10)), 2)) < 1e16, false) THEN 'Amount must be a number' END AS error
FROM customer_requests WHERE op IN ('add', 'update')
