WITH billed AS (
    SELECT DISTINCT customer_id, CAST(left(bill_month, 4) AS INT) * 12 + CAST(right(bill_month, 2) AS INT) - 1 AS m
    FROM bills WHERE regexp_full_match(bill_month, '[0-9]{4}-(0[1-9]|1[0-2])')
),
spans AS (
    SELECT id, status, monthly_amount, min(m) AS first, max(m) AS last
    FROM customers LEFT JOIN billed ON customer_id = id GROUP BY id, status, monthly_amount
),
due AS (
    SELECT id, monthly_amount, unnest(generate_series(coalesce(first, 2026 * 12 + 11),
           CASE WHEN status = 'ACTIVE' THEN 2026 * 12 + 11 ELSE least(last, 2026 * 12 + 11) END)) AS m
    FROM spans WHERE first IS NOT NULL OR status = 'ACTIVE'
)
SELECT id AS customer_id, printf('%04d-%02d', due.m // 12, due.m % 12 + 1) AS month, monthly_amount AS expected
FROM due LEFT JOIN billed ON customer_id = id AND billed.m = due.m WHERE customer_id IS NULL
