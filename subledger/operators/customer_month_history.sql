WITH valid AS (
    SELECT customer_id, amount, upper(status) = 'PAID' AS paid, payment_date,
           CAST(left(bill_month, 4) AS INT) * 12 + CAST(right(bill_month, 2) AS INT) - 1 AS m
    FROM bills WHERE customer_id IS NOT NULL AND regexp_full_match(bill_month, '[0-9]{4}-(0[1-9]|1[0-2])')
),
settled AS (
    SELECT *, CASE WHEN paid THEN greatest(m, coalesce(year(payment_date) * 12 + month(payment_date) - 1, m)) END AS paid_m FROM valid
),
grid AS (
    SELECT customer_id, unnest(generate_series(min(m), 2026 * 12 + 11)) AS m FROM valid GROUP BY customer_id
),
billed AS (SELECT customer_id, m, count(*) AS n, coalesce(sum(amount), 0) AS total FROM settled GROUP BY customer_id, m),
collected AS (SELECT customer_id, paid_m AS m, count(*) AS n, coalesce(sum(amount), 0) AS total FROM settled WHERE paid GROUP BY customer_id, paid_m)
SELECT customer_id, printf('%04d-%02d', m // 12, m % 12 + 1) AS month, coalesce(b.total, 0) AS billed, coalesce(c.total, 0) AS collected,
       sum(coalesce(b.n, 0) - coalesce(c.n, 0)) OVER so_far AS open_bills, sum(coalesce(b.total, 0) - coalesce(c.total, 0)) OVER so_far AS open_amount
FROM grid LEFT JOIN billed b USING (customer_id, m) LEFT JOIN collected c USING (customer_id, m)
WINDOW so_far AS (PARTITION BY customer_id ORDER BY m)
