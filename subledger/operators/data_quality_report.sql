-- Rows breaking basic data rules, per table and rule.
SELECT 'customers' AS table_name, 'name_blank' AS rule,
       count(*) FILTER (WHERE name IS NULL OR regexp_replace(name, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') = '') AS rows FROM customers
UNION ALL SELECT 'customers', 'phone_not_10_digits',
       count(*) FILTER (WHERE NOT coalesce(regexp_matches(replace(replace(phone, ' ', ''), '-', ''), '^[0-9]{10}$'), false)) FROM customers
UNION ALL SELECT 'customers', 'status_unknown',
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('ACTIVE', 'INACTIVE', 'SUSPENDED')) FROM customers
UNION ALL SELECT 'bills', 'customer_missing',
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT id FROM customers)) FROM bills
UNION ALL SELECT 'bills', 'amount_null', count(*) FILTER (WHERE amount IS NULL) FROM bills
UNION ALL SELECT 'bills', 'status_unknown', count(*) FILTER (WHERE status IS NULL OR status NOT IN ('PAID', 'UNPAID')) FROM bills
UNION ALL SELECT 'bills', 'paid_without_date', count(*) FILTER (WHERE upper(status) = 'PAID' AND payment_date IS NULL) FROM bills
UNION ALL SELECT 'ledger_entries', 'repeated_row', (SELECT count(*) FROM ledger_entries) - (SELECT count(DISTINCT id) FROM ledger_entries)
UNION ALL SELECT 'ledger_entries', 'bill_missing',
       (SELECT count(DISTINCT id) FROM ledger_entries WHERE bill_id IS NOT NULL AND bill_id NOT IN (SELECT id FROM bills))
UNION ALL SELECT 'expenses', 'date_null', count(*) FILTER (WHERE expense_date IS NULL) FROM expenses
UNION ALL SELECT 'expenses', 'amount_null', count(*) FILTER (WHERE amount IS NULL) FROM expenses
