WITH valid AS (
    SELECT customer_id, CAST(left(bill_month, 4) AS INT) * 12 + CAST(right(bill_month, 2) AS INT) - 1 AS m, amount, status
    FROM bills
    WHERE customer_id IS NOT NULL AND regexp_full_match(bill_month, '[0-9]{4}-(0[1-9]|1[0-2])')
),
firsts AS (SELECT customer_id, min(m) AS cohort FROM valid GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS customers FROM firsts GROUP BY cohort),
grid AS (SELECT cohort, customers, unnest(generate_series(cohort, (SELECT max(m) FROM valid))) AS m FROM sizes),
active AS (
    SELECT cohort, m, count(DISTINCT customer_id) AS billed, sum(amount) FILTER (upper(status) = 'PAID') AS collected
    FROM valid JOIN firsts USING (customer_id) GROUP BY cohort, m
)
SELECT printf('%04d-%02d', cohort // 12, cohort % 12 + 1) AS cohort, CAST(m - cohort AS INT) AS month_no, customers,
       coalesce(billed, 0) AS billed, coalesce(billed, 0) / customers AS retention, coalesce(collected, 0) AS collected
FROM grid LEFT JOIN active USING (cohort, m)
