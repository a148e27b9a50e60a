-- Unpaid bills past due on the default as_of day, never reminded or last reminded at least 3 days ago.
SELECT id AS bill_id, customer_id, CAST(DATE '2026-12-20' - due_date AS INTEGER) AS days_overdue,
       CAST(coalesce(reminder_count, 0) AS INTEGER) AS reminders_sent, last_reminder_date
FROM bills
WHERE upper(status) = 'UNPAID' AND due_date < DATE '2026-12-20'
  AND (last_reminder_date IS NULL OR DATE '2026-12-20' - last_reminder_date >= 3)
