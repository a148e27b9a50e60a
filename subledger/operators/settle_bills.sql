-- Outcome per settle request at the default as_of.
WITH r AS (
  SELECT p.seq, p.bill_id, b.id AS bid, coalesce(upper(b.status) = 'PAID', false) AS was_paid,
         coalesce(regexp_replace(p.receipt_no, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '') = '' AS no_receipt
  FROM payment_requests p LEFT JOIN bills b ON p.bill_id = b.id
  WHERE p.kind = 'settle'),
w AS (SELECT bill_id, min(seq) AS win FROM r WHERE bid IS NOT NULL AND NOT was_paid AND NOT no_receipt GROUP BY 1)
SELECT r.seq, r.bill_id,
       CASE WHEN r.bill_id IS NULL THEN 'invalid' WHEN r.bid IS NULL THEN 'not_found'
            WHEN r.was_paid OR r.seq > w.win THEN 'refused' WHEN r.no_receipt THEN 'invalid' ELSE 'settled' END AS outcome,
       CASE WHEN r.bill_id IS NULL THEN 'Select a bill' WHEN r.bid IS NULL THEN NULL
            WHEN r.was_paid OR r.seq > w.win THEN 'Bill already paid'
            WHEN r.no_receipt THEN 'Receipt number required' END AS error
FROM r LEFT JOIN w ON r.bill_id = w.bill_id
