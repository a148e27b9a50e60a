-- Every month against every customer, from the revenue of that month and of the one before.
WITH monthly AS (
    SELECT customer_id, CAST(left(bill_month, 4) AS INT) * 12 + CAST(right(bill_month, 2) AS INT) - 1 AS m,
           coalesce(sum(amount), 0) AS revenue
    FROM bills
    WHERE customer_id IS NOT NULL AND regexp_full_match(bill_month, '[0-9]{4}-(0[1-9]|1[0-2])')
    GROUP BY ALL
),
months AS (SELECT unnest(generate_series(min(m), max(m))) AS m FROM monthly),
firsts AS (SELECT customer_id, min(m) AS first FROM monthly GROUP BY customer_id),
moves AS (
    SELECT months.m, first, a.revenue AS was, b.revenue AS is_now
    FROM months CROSS JOIN firsts
    LEFT JOIN monthly a ON a.customer_id = firsts.customer_id AND a.m = months.m - 1
    LEFT JOIN monthly b ON b.customer_id = firsts.customer_id AND b.m = months.m
)
SELECT printf('%04d-%02d', m // 12, m % 12 + 1) AS month,
       coalesce(sum(was), 0) AS opening,
       coalesce(sum(is_now) FILTER (m = first), 0) AS new_revenue,
       coalesce(sum(is_now) FILTER (m > first AND was IS NULL), 0) AS returned,
       coalesce(sum(is_now - was) FILTER (is_now > was), 0) AS expansion,
       coalesce(sum(is_now - was) FILTER (is_now < was), 0) AS contraction,
       coalesce(-sum(was) FILTER (is_now IS NULL), 0) AS lost,
       coalesce(sum(is_now), 0) AS closing
FROM moves GROUP BY m ORDER BY m
