-- Phones in international form: spaces and hyphens removed, 91 prefixed to 10-digit numbers and others lacking it.
WITH t AS (SELECT id, phone AS phone_raw, replace(replace(phone, ' ', ''), '-', '') AS p FROM customers)
SELECT id, phone_raw,
       CASE WHEN p IS NULL OR p = '' THEN NULL
            WHEN regexp_matches(p, '^[0-9]{10}$') OR NOT starts_with(p, '91') THEN '91' || p
            ELSE p END AS phone
FROM t
