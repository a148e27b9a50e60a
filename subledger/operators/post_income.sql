-- Ledger lines for every post request at the default as_of.
SELECT seq, bill_id, 'INCOME' AS type, 'Bill Payment' AS category, CASE WHEN regexp_matches(regexp_replace(amount, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND abs(round(TRY_CAST(regexp_replace(amount, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS DOUBLE)::DECIMAL(38,10), 2)) < 1e16 THEN CAST(round(TRY_CAST(regexp_replace(amount, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS amount,
       'Bill #' || coalesce(CAST(bill_id AS VARCHAR), 'None') || ' Payment' AS note,
       TIMESTAMP '2026-12-20 10:00:00' AS date, TIMESTAMP '2026-12-20 10:00:00' AS payment_date,
       customer, payment_method
FROM payment_requests WHERE kind = 'post'
