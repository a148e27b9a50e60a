-- Ledger income per payment method over all dates, with its share.
WITH g AS (SELECT payment_method, coalesce(sum(amount), 0) AS total FROM (SELECT DISTINCT * FROM ledger_entries) GROUP BY 1),
t AS (SELECT sum(total) AS grand FROM g)
SELECT payment_method, total,
       CASE WHEN grand <> 0 THEN round_even(CAST(total AS DECIMAL(38,6)) * 100 / CAST(grand AS DECIMAL(38,6)), 1) END::DOUBLE AS share_pct
FROM g, t
