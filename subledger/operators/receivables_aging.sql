-- Open bills per customer and days-past-due bucket at the default as_of.
SELECT customer_id,
       CASE WHEN d <= 0 THEN 'current' WHEN d <= 30 THEN '1-30' WHEN d <= 60 THEN '31-60'
            WHEN d <= 90 THEN '61-90' ELSE '90+' END AS bucket,
       count(*) AS bills, coalesce(sum(amount), 0) AS amount
FROM (SELECT *, DATE '2026-12-20' - due_date AS d FROM bills) t
WHERE (status IS NULL OR upper(status) <> 'PAID') AND customer_id IS NOT NULL AND due_date IS NOT NULL
GROUP BY 1, 2
