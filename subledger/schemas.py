"""Fixed schemas of the stored billing tables and of the request batches.

Tables are always read with these schemas, never inferred, so a job sees the
same column types whatever files happen to be present.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

PLANS = T.StructType([
    T.StructField("plan_name", T.StringType()),
    T.StructField("price", MONEY),
])

CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("plan_name", T.StringType()),
    T.StructField("monthly_amount", MONEY),
    T.StructField("status", T.StringType()),
])

BILLS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("bill_month", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("due_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("payment_date", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("reminder_count", T.IntegerType()),
    T.StructField("last_reminder_date", T.DateType()),
    T.StructField("tax", MONEY),
    T.StructField("discount", MONEY),
    T.StructField("receipt_no", T.StringType()),
])

LEDGER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("note", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("bill_id", T.LongType()),
    T.StructField("payment_date", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("customer", T.StringType()),
    T.StructField("payment_method", T.StringType()),
])

EXPENSES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("payment_method", T.StringType()),
    T.StructField("expense_date", T.DateType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

_REQUEST_HEAD = [
    T.StructField("seq", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
]

CUSTOMER_REQUESTS = T.StructType(_REQUEST_HEAD + [
    T.StructField("op", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("plan_name", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("status", T.StringType()),
])

BILL_REQUESTS = T.StructType(_REQUEST_HEAD + [
    T.StructField("op", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("bill_id", T.LongType()),
    T.StructField("amount", T.StringType()),
    T.StructField("due_date", T.StringType()),
])

PAYMENT_REQUESTS = T.StructType(_REQUEST_HEAD + [
    T.StructField("kind", T.StringType()),
    T.StructField("bill_id", T.LongType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("receipt_no", T.StringType()),
    T.StructField("customer", T.StringType()),
    T.StructField("amount", T.StringType()),
])

REMINDER_REQUESTS = T.StructType(_REQUEST_HEAD + [
    T.StructField("bill_id", T.LongType()),
    T.StructField("reminder_date", T.StringType()),
])

EXPENSE_REQUESTS = T.StructType(_REQUEST_HEAD + [
    T.StructField("op", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("expense_date", T.StringType()),
])

LEGACY_CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("plan", T.StringType()),
    T.StructField("status", T.StringType()),
])

LEGACY_BILLS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("amount", T.StringType()),
    T.StructField("due_date", T.StringType()),
    T.StructField("status", T.StringType()),
])

# Every table the library reads, by its stored name.
TABLES: dict[str, T.StructType] = {
    "plans": PLANS,
    "customers": CUSTOMERS,
    "bills": BILLS,
    "ledger_entries": LEDGER,
    "expenses": EXPENSES,
    "customer_requests": CUSTOMER_REQUESTS,
    "bill_requests": BILL_REQUESTS,
    "payment_requests": PAYMENT_REQUESTS,
    "reminder_requests": REMINDER_REQUESTS,
    "expense_requests": EXPENSE_REQUESTS,
    "legacy_customers": LEGACY_CUSTOMERS,
    "legacy_bills": LEGACY_BILLS,
}

# The tables the dashboard, billing and accounting jobs work from.
CORE_TABLES = ("plans", "customers", "bills", "ledger_entries", "expenses")
