-- Paid bills and postings that disagree, with the first issue that applies.
WITH p AS (SELECT bill_id, count(*) AS postings, coalesce(sum(amount), 0) AS posted
           FROM (SELECT DISTINCT * FROM ledger_entries) WHERE bill_id IS NOT NULL GROUP BY 1),
b AS (SELECT id, amount, coalesce(upper(status) = 'PAID', false) AS paid FROM bills),
j AS (SELECT coalesce(b.id, p.bill_id) AS bill_id, b.id AS bid, b.amount AS bill_amount, b.paid,
             coalesce(p.posted, 0) AS posted, coalesce(p.postings, 0) AS postings
      FROM b FULL OUTER JOIN p ON b.id = p.bill_id
      WHERE b.paid OR p.bill_id IS NOT NULL),
k AS (SELECT *, CASE WHEN bid IS NULL THEN 'unknown_bill'
                     WHEN paid AND postings = 0 THEN 'missing_posting'
                     WHEN NOT paid AND postings > 0 THEN 'posted_unpaid'
                     WHEN postings > 1 THEN 'double_posting'
                     WHEN bill_amount IS NULL OR posted <> bill_amount THEN 'amount_mismatch' END AS issue FROM j)
SELECT bill_id, bill_amount, posted, postings, issue FROM k WHERE issue IS NOT NULL
