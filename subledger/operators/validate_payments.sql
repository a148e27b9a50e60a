-- Error of every settle request checked on its own against the stored bills.
SELECT p.seq, p.bill_id, CASE
  WHEN p.bill_id IS NULL OR b.id IS NULL THEN 'Select a bill'
  WHEN upper(b.status) = 'PAID' THEN 'Bill already paid'
  WHEN coalesce(regexp_replace(p.receipt_no, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '') = '' THEN 'Receipt number required' END AS error
FROM payment_requests p LEFT JOIN bills b ON p.bill_id = b.id
WHERE p.kind = 'settle'
