-- Reminder counts and the last request's date per reminded bill.
WITH r AS (SELECT bill_id, count(*) AS n, arg_max(reminder_date, seq) AS last_text
           FROM reminder_requests WHERE bill_id IS NOT NULL GROUP BY 1)
SELECT b.id AS bill_id, CAST(coalesce(b.reminder_count, 0) + r.n AS INTEGER) AS reminder_count,
       CASE WHEN regexp_matches(r.last_text, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(try_strptime(r.last_text, '%Y-%m-%d') AS DATE) END AS last_reminder_date
FROM bills b JOIN r ON r.bill_id = b.id
