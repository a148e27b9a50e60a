-- Due tags of registered bills relative to the default as_of day.
SELECT b.id AS bill_id,
       CASE WHEN upper(b.status) = 'PAID' THEN 'paid'
            WHEN b.due_date - DATE '2026-12-20' < 0 THEN 'overdue'
            WHEN b.due_date - DATE '2026-12-20' <= 2 THEN 'due_soon'
            ELSE 'unpaid' END AS tag,
       CAST(b.due_date - DATE '2026-12-20' AS INTEGER) AS days_left,
       coalesce(upper(b.status) = 'UNPAID', false) AS actionable
FROM bills b JOIN customers c ON b.customer_id = c.id
