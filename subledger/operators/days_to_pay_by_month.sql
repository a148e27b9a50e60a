-- Days from billing to payment per bill month, over paid bills.
SELECT bill_month, count(*) AS bills,
       avg(date_diff('day', CAST(created_at AS DATE), CAST(payment_date AS DATE)))::DOUBLE AS avg_days,
       max(date_diff('day', CAST(created_at AS DATE), CAST(payment_date AS DATE)))::INTEGER AS max_days,
       count(*) FILTER (WHERE CAST(payment_date AS DATE) > due_date) AS late_bills
FROM bills
WHERE upper(status) = 'PAID' AND bill_month IS NOT NULL AND created_at IS NOT NULL AND payment_date IS NOT NULL
GROUP BY 1
