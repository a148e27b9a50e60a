-- Billed, collected and collected share per bill month.
SELECT bill_month, coalesce(sum(amount), 0) AS billed,
       coalesce(sum(amount) FILTER (WHERE upper(status) = 'PAID'), 0) AS collected,
       CASE WHEN coalesce(sum(amount), 0) <> 0
            THEN CAST(coalesce(sum(amount) FILTER (WHERE upper(status) = 'PAID'), 0) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) END AS rate
FROM bills WHERE bill_month IS NOT NULL GROUP BY 1
