WITH known AS (SELECT * FROM bills WHERE customer_id IN (SELECT id FROM customers)),
lines AS (
    SELECT customer_id, created_at AS line_time, 'charge' AS kind, id AS bill_id, bill_month, amount, amount AS change FROM known
    UNION ALL
    SELECT customer_id, payment_date, 'payment', id, bill_month, amount, -amount FROM known WHERE upper(status) = 'PAID'
)
SELECT customer_id, row_number() OVER account AS line_no, line_time, kind, bill_id, bill_month, amount,
       coalesce(sum(change) OVER account, 0) AS balance
FROM lines
WINDOW account AS (
    PARTITION BY customer_id
    ORDER BY line_time NULLS LAST, kind, bill_id, amount NULLS FIRST, bill_month NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
)
