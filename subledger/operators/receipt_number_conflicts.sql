-- Stripped receipt numbers on two or more bills.
SELECT r AS receipt_no, count(*) AS bills, min(id) AS first_bill_id
FROM (SELECT regexp_replace(receipt_no, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS r, id FROM bills) t
WHERE r IS NOT NULL AND r <> ''
GROUP BY 1 HAVING count(*) >= 2
