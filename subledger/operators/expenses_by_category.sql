-- All-time expense per category as typed, with its share.
WITH g AS (SELECT category, sum(amount) AS total FROM expenses GROUP BY 1),
t AS (SELECT sum(total) AS grand FROM g)
SELECT category, total,
       CASE WHEN grand <> 0 AND total IS NOT NULL
            THEN round_even(CAST(total AS DECIMAL(38,6)) * 100 / CAST(grand AS DECIMAL(38,6)), 1) END::DOUBLE AS share_pct
FROM g, t
