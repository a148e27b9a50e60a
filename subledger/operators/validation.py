"""Form rules as column expressions: each gives the first failing rule's message, or NULL.

Validators never raise; a batch of requests gets an `error` column and the
callers quarantine the failing rows with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import vocabulary as V
from ..functions.text import is_blank, is_money, is_ten_digits, strip_text

# The strict form's e-mail pattern, with Unicode word characters.
EMAIL_PATTERN = r"(?U)\A[\w.-]+@[\w.-]+\.\w+\z"


def _first(*rules: tuple[Column, str]) -> Column:
    """The message of the first rule whose condition holds, else NULL."""
    expr = None
    for cond, message in rules:
        expr = F.when(cond, F.lit(message)) if expr is None else expr.when(cond, F.lit(message))
    return expr


def customer_error_basic(name="name", phone="phone", email="email", amount="amount") -> Column:
    """Rules applied when a customer is added or updated (values are not trimmed)."""
    e = F.col(email)
    bad_email = ~is_blank(e) & ~(e.contains("@") & e.contains("."))
    return _first(
        (is_blank(name), V.NAME_REQUIRED),
        (~is_ten_digits(phone), V.PHONE_BASIC),
        (bad_email, V.EMAIL_INVALID),
        (~is_money(amount), V.AMOUNT_NOT_NUMBER),
    )


def customer_error_strict(name="name", phone="phone", email="email", amount="amount") -> Column:
    """The stricter form rules: fields are stripped first and NULL counts as empty."""
    n, p, e, a = (F.coalesce(strip_text(c), F.lit("")) for c in (name, phone, email, amount))
    return _first(
        (n == "", V.NAME_REQUIRED),
        (~is_ten_digits(p), V.PHONE_STRICT),
        ((e != "") & ~e.rlike(EMAIL_PATTERN), V.EMAIL_INVALID),
        (a == "", V.AMOUNT_REQUIRED),
        (~is_money(a), V.AMOUNT_NOT_NUMBER),
    )


def validate_customers_strict(customer_requests: DataFrame) -> DataFrame:
    """seq and the strict-rule error (NULL when valid) of every add or update request."""
    return customer_requests.where(F.col("op").isin("add", "update")).select(
        "seq", customer_error_strict().alias("error")
    )


def quarantine_customers_strict(customer_requests: DataFrame) -> DataFrame:
    """The add and update requests failing the strict rules, whole, with their message."""
    checked = customer_requests.where(F.col("op").isin("add", "update")).withColumn(
        "error", customer_error_strict()
    )
    return checked.where(F.col("error").isNotNull())


def validate_customers(customer_requests: DataFrame) -> DataFrame:
    """seq and the basic-rule error (NULL when valid) of every add or update request."""
    return customer_requests.where(F.col("op").isin("add", "update")).select(
        "seq", customer_error_basic().alias("error")
    )


def expense_error(category="category", amount="amount") -> Column:
    """An expense needs a category and an amount (not trimmed), and the amount must be a number."""
    return _first(
        (is_blank(category) | is_blank(amount), V.EXPENSE_INCOMPLETE),
        (~is_money(amount), V.EXPENSE_AMOUNT_INVALID),
    )


def bill_request_error(op="op", customer_id="customer_id", amount="amount", due_date="due_date") -> Column:
    """A new bill needs a customer, an amount and a due date; an edit the last two; then a numeric amount."""
    is_create = F.col(op) == "create"
    cid = F.col(customer_id)
    return _first(
        (
            is_create & (cid.isNull() | (cid == 0) | is_blank(amount) | is_blank(due_date)),
            V.BILL_CREATE_INCOMPLETE,
        ),
        (~is_create & (is_blank(amount) | is_blank(due_date)), V.BILL_EDIT_INCOMPLETE),
        (~is_money(amount), V.AMOUNT_NOT_NUMBER),
    )


def receipt_missing(receipt_no="receipt_no") -> Column:
    """A receipt number that is NULL or blank once stripped."""
    return F.coalesce(strip_text(receipt_no), F.lit("")) == ""


def validate_bill_requests(bill_requests: DataFrame) -> DataFrame:
    """seq, op and the first failing rule's message (NULL when valid) of every bill request."""
    return bill_requests.select("seq", "op", bill_request_error().alias("error"))


def validate_expense_requests(expense_requests: DataFrame) -> DataFrame:
    """seq, op and the error of every add or update expense request."""
    return expense_requests.where(F.col("op").isin("add", "update")).select("seq", "op", expense_error().alias("error"))


def validate_payments(payment_requests: DataFrame, bills: DataFrame) -> DataFrame:
    """seq, bill_id and the error of every settle request checked against the stored bills.

    A request must name an existing bill that is not already paid (upper-cased
    status PAID) and carry a receipt number that is not blank once stripped.
    Each request is checked on its own; repeats within a batch are the
    settlement's concern.
    """
    settle = payment_requests.where(F.col("kind") == "settle")
    status = bills.select(F.col("id").alias("bill_id"), F.upper("status").alias("_status"), F.lit(True).alias("_found"))
    j = settle.join(status, "bill_id", "left")
    error = _first(
        (F.col("bill_id").isNull() | F.col("_found").isNull(), V.SELECT_A_BILL),
        (F.coalesce(F.col("_status") == "PAID", F.lit(False)), V.BILL_ALREADY_PAID),
        (receipt_missing(), V.RECEIPT_REQUIRED),
    )
    return j.select("seq", "bill_id", error.alias("error"))
