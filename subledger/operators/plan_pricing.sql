-- Customers repriced from the plan catalogue.
SELECT c.id, c.plan_name, CASE WHEN p.plan_name IS NOT NULL THEN p.price ELSE c.monthly_amount END AS monthly_amount,
       p.plan_name IS NOT NULL AS known_plan
FROM customers c LEFT JOIN plans p ON c.plan_name = p.plan_name
