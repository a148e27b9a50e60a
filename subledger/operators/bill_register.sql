-- Registered bills for display, newest first.
SELECT b.id, c.name, b.bill_month, b.amount, b.due_date, b.status,
       coalesce(b.payment_method, '') AS payment_method, coalesce(b.receipt_no, '') AS receipt_no,
       coalesce(strftime(b.payment_date, '%Y-%m-%d %H:%M:%S'), '') AS payment_date,
       coalesce(b.reminder_count, 0) AS reminder_count,
       coalesce(strftime(b.last_reminder_date, '%Y-%m-%d'), '') AS last_reminder_date
FROM bills b JOIN customers c ON b.customer_id = c.id
ORDER BY b.created_at DESC, b.id DESC
