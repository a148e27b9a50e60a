-- All customers for display, by name in binary order, then id.
SELECT id, coalesce(name, '') AS name, coalesce(phone, '') AS phone, coalesce(email, '') AS email,
       coalesce(address, '') AS address, coalesce(plan_name, '') AS plan_name,
       coalesce(monthly_amount, 0) AS monthly_amount, coalesce(status, '') AS status,
       CAST(id AS VARCHAR) || ' - ' || coalesce(name, '') AS label
FROM customers ORDER BY name, id
