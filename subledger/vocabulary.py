"""Fixed texts the jobs write into tables, kept together so they are easy to review.

Users see these strings in outcome reports, the ledger and generated documents,
so they are part of each job's result.
"""

# Messages of the customer form, basic rules then the stricter form rules.
NAME_REQUIRED = "Name is required"
PHONE_BASIC = "Phone number must be exactly 10 digits"
PHONE_STRICT = "Phone must be exactly 10 digits"
EMAIL_INVALID = "Invalid email format"
AMOUNT_REQUIRED = "Amount is required"
AMOUNT_NOT_NUMBER = "Amount must be a number"

# Messages of the bill, payment and expense forms.
BILL_CREATE_INCOMPLETE = "Select customer, enter amount & due date"
BILL_EDIT_INCOMPLETE = "Amount and Due Date required"
SELECT_A_BILL = "Select a bill"
BILL_ALREADY_PAID = "Bill already paid"
RECEIPT_REQUIRED = "Receipt number required"
EXPENSE_INCOMPLETE = "Category & Amount required"
EXPENSE_AMOUNT_INVALID = "Invalid amount"
PHONE_NOT_FOUND = "Customer phone not found"

# Labels of income ledger lines: type, category, the payer when a bill has no customer, and the note.
LEDGER_TYPE = "INCOME"
LEDGER_CATEGORY = "Bill Payment"
UNKNOWN_PAYER = "Unknown"
NOTE_PREFIX, NOTE_SUFFIX = "Bill #", " Payment"

# Lines of an invoice document and the payment note of a bill.
INVOICE_SUBTITLE = "Internet Service Provider"
INVOICE_FOOTER = "This is a system generated bill."
PAYMENT_NOTE_PREFIX = "Internet Bill - "
