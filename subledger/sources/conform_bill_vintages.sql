-- Current bills plus older text-layout bills with parsed amounts and dates.
SELECT *, CAST(NULL AS VARCHAR) AS rejected FROM bills
UNION ALL
SELECT id, customer_id, NULL AS bill_month, CASE WHEN regexp_matches(regexp_replace(amount, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND abs(round(TRY_CAST(regexp_replace(amount, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS DOUBLE)::DECIMAL(38,10), 2)) < 1e16 THEN CAST(round(TRY_CAST(regexp_replace(amount, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS amount, CASE WHEN regexp_matches(due_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(try_strptime(due_date, '%Y-%m-%d') AS DATE) END AS due_date, status,
       NULL, NULL, NULL, 0, NULL, 0, 0, NULL,
       nullif(concat_ws(',', CASE WHEN coalesce(regexp_replace(amount, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '') <> '' AND (CASE WHEN regexp_matches(regexp_replace(amount, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND abs(round(TRY_CAST(regexp_replace(amount, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS DOUBLE)::DECIMAL(38,10), 2)) < 1e16 THEN CAST(round(TRY_CAST(regexp_replace(amount, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END) IS NULL THEN 'amount' END, CASE WHEN coalesce(regexp_replace(due_date, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '') <> '' AND (CASE WHEN regexp_matches(due_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(try_strptime(due_date, '%Y-%m-%d') AS DATE) END) IS NULL THEN 'due_date' END), '') AS rejected
FROM legacy_bills
