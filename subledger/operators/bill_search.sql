-- Registered UNPAID bills whose name or id contains '7'.
SELECT b.id, c.name, b.bill_month, b.amount, b.status
FROM bills b JOIN customers c ON b.customer_id = c.id
WHERE upper(b.status) = 'UNPAID'
  AND (coalesce(contains(lower(c.name), '7'), false) OR contains(CAST(b.id AS VARCHAR), '7'))
