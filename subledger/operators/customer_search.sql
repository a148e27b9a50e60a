-- Customers whose lower-cased name or phone contains 'ka'.
SELECT * FROM customers
WHERE coalesce(contains(lower(name), 'ka'), false) OR coalesce(contains(lower(phone), 'ka'), false)
