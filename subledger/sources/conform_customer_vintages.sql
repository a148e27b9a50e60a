-- Current customers plus older-layout customers in the current schema.
SELECT id, name, phone, email, address, plan_name, monthly_amount, status FROM customers
UNION ALL
SELECT id, name, phone, NULL, address, plan, NULL, status FROM legacy_customers
