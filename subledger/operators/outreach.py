"""Reminders, payment links and invoices, produced as datasets (nothing is sent).

Payee, brand and payment number are parameters. Text is percent-encoded with
built-in expressions, so every row stays inside generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import vocabulary as V
from ..functions.text import (
    bill_is_open,
    money_text,
    parse_ymd,
    to_datetime,
    upper_is,
    url_quote,
)

DEFAULT_PAYEE_ID = "payee@bank"
DEFAULT_BRAND = "Neighbourhood Broadband"
DEFAULT_PAYMENT_NUMBER = "9000000000"


def normalized_phone(phone, prefix_rule: str = "digits10"):
    """Phone in the international form used by chat links.

    Spaces and hyphens are removed. 'digits10' prefixes 91 to any 10-digit number and
    to anything not already starting with 91; 'startswith' prefixes only when it does
    not start with 91. An empty result is NULL.
    """
    if prefix_rule not in ("digits10", "startswith"):
        raise ValueError(f"unknown prefix_rule {prefix_rule!r}")
    cleaned = F.translate(phone if not isinstance(phone, str) else F.col(phone), " -", "")
    needs = ~cleaned.startswith("91")
    if prefix_rule == "digits10":
        needs = cleaned.rlike(r"\A[0-9]{10}\z") | needs
    return F.when(cleaned != "", F.when(needs, F.concat(F.lit("91"), cleaned)).otherwise(cleaned))


def normalize_phones(customers: DataFrame, prefix_rule: str = "digits10") -> DataFrame:
    """id, phone_raw and the normalized phone of every customer."""
    return customers.select(
        "id", F.col("phone").alias("phone_raw"), normalized_phone("phone", prefix_rule).alias("phone")
    )


def _amount_or_none(c: str):
    return F.coalesce(money_text(c), F.lit("None"))


def payment_link(payee_id: str, payee_name: str):
    """upi:// link for the current row's amount and bill_month."""
    note = F.concat(F.lit(V.PAYMENT_NOTE_PREFIX), F.coalesce("bill_month", F.lit("None")))
    return F.concat(
        F.lit(f"upi://pay?pa={payee_id}&pn="),
        url_quote(F.lit(payee_name)),
        F.lit("&am="),
        _amount_or_none("amount"),
        F.lit("&cu=INR&tn="),
        url_quote(note),
    )


def payment_links(bills: DataFrame, payee_id: str = DEFAULT_PAYEE_ID, payee_name: str = DEFAULT_BRAND) -> DataFrame:
    """A payment-app link for every open bill (upper-cased status not PAID, NULL included)."""
    return bills.where(bill_is_open("status")).select(
        F.col("id").alias("bill_id"), payment_link(payee_id, payee_name).alias("link")
    )


def reminder_outbox(
    bills: DataFrame,
    customers: DataFrame,
    payee_id: str = DEFAULT_PAYEE_ID,
    payee_name: str = DEFAULT_BRAND,
    payment_number: str = DEFAULT_PAYMENT_NUMBER,
    brand: str = DEFAULT_BRAND,
    prefix_rule: str = "digits10",
    match_by: str = "id",
) -> DataFrame:
    """Reminder message and chat link for every bill whose upper-cased status is UNPAID.

    The contact phone is found by the bill's customer id (match_by='name' instead
    takes the lowest-id customer with the same name). A missing customer or an
    empty phone gives the error 'Customer phone not found' and no link.
    """
    due = bills.where(upper_is("status", "UNPAID")).select(
        F.col("id").alias("bill_id"), "customer_id", "bill_month", "amount", "due_date"
    )
    contacts = customers.select(F.col("id").alias("customer_id"), "name", "phone")
    rows = due.join(contacts, "customer_id", "left")
    if match_by == "name":
        # Legacy lookup: the phone of the lowest-id customer carrying the bill's customer's name.
        namesakes = customers.where(F.col("name").isNotNull()).groupBy("name").agg(
            F.min_by("phone", "id").alias("_namesake_phone")
        )
        rows = rows.join(namesakes, "name", "left").withColumn("phone", F.col("_namesake_phone"))
    elif match_by != "id":
        raise ValueError(f"unknown match_by {match_by!r}")
    phone = normalized_phone("phone", prefix_rule)
    error = F.when(phone.isNull(), F.lit(V.PHONE_NOT_FOUND))
    message = F.concat(
        F.lit("Dear "), F.coalesce(F.nullif(F.trim("name"), F.lit("")), F.lit("customer")),
        F.lit(f", {brand} has not yet received ₹"), _amount_or_none("amount"),
        F.coalesce(F.concat(F.lit(" for your connection in "), F.col("bill_month")), F.lit(" for your connection")),
        F.coalesce(F.concat(F.lit(", payable by "), F.date_format("due_date", "d MMMM yyyy")), F.lit("")),
        F.lit(".\nThis link opens your payment app with everything filled in: "), payment_link(payee_id, payee_name),
        F.lit(f"\nYou can also send the amount to {payment_number}. If you have paid already, please ignore this message."),
    )
    out = rows.select("bill_id", "customer_id", phone.alias("phone"), error.alias("error"), message.alias("message"))
    return out.withColumn(
        "url",
        F.when(
            F.col("error").isNull(),
            F.concat(F.lit("https://wa.me/"), F.col("phone"), F.lit("?text="), url_quote("message")),
        ),
    )


def invoice_documents(bills: DataFrame, customers: DataFrame, as_of, brand: str = DEFAULT_BRAND) -> DataFrame:
    """One invoice text per registered bill: BILL_<id>_<month> and its body.

    Payment lines appear only when the status is exactly PAID; NULL values print as ''.
    """
    generated = to_datetime(as_of).strftime("%Y-%m-%d %H:%M")
    names = customers.select(F.col("id").alias("customer_id"), "name")
    reg = bills.join(names, "customer_id", "inner")

    def v(c):
        return F.coalesce(c if not isinstance(c, str) else F.col(c).cast("string"), F.lit(""))

    paid = F.col("status").eqNullSafe("PAID")
    body = F.concat_ws(
        "\n",
        F.lit(brand),
        F.lit(V.INVOICE_SUBTITLE),
        F.concat(F.lit("Bill ID: "), v("id")),
        F.concat(F.lit("Bill Month: "), v("bill_month")),
        F.concat(F.lit("Customer Name: "), v("name")),
        F.concat(F.lit("Status: "), v("status")),
        F.concat(F.lit("Amount: ₹"), v(money_text("amount"))),
        F.concat(F.lit("Due Date: "), v(F.date_format("due_date", "yyyy-MM-dd"))),
        F.when(paid, F.concat(F.lit("Paid Via: "), v("payment_method"))),
        F.when(paid, F.concat(F.lit("Paid On: "), v(F.date_format("payment_date", "yyyy-MM-dd HH:mm:ss")))),
        F.lit(V.INVOICE_FOOTER),
        F.lit(f"Generated on {generated}"),
    )
    return reg.select(
        F.col("id").alias("bill_id"),
        F.concat(F.lit("BILL_"), v("id"), F.lit("_"), v("bill_month")).alias("doc_name"),
        body.alias("body"),
    )


def track_reminders(bills: DataFrame, reminder_requests: DataFrame) -> DataFrame:
    """Per bill named by reminders: stored count (NULL as 0) plus reminders, and the last request's date.

    "Last" is by arrival (highest seq), not the latest date. Counts and the
    last date are combined map-side (count, max_by), so a bill reminded very
    often does not concentrate rows in one task.
    """
    per_bill = (
        reminder_requests.where(F.col("bill_id").isNotNull())
        .groupBy("bill_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max_by("reminder_date", "seq").alias("_last"),
        )
    )
    stored = bills.select(F.col("id").alias("bill_id"), "reminder_count")
    return stored.join(per_bill, "bill_id", "inner").select(
        "bill_id",
        (F.coalesce("reminder_count", F.lit(0)) + F.col("_n")).cast("int").alias("reminder_count"),
        parse_ymd("_last").alias("last_reminder_date"),
    )


def apply_reminders(bills: DataFrame, tracked: DataFrame) -> DataFrame:
    """The bills table with reminder_count and last_reminder_date replaced where tracked."""
    t = tracked.select(
        F.col("bill_id").alias("id"),
        F.col("reminder_count").alias("_rc"),
        F.col("last_reminder_date").alias("_lr"),
        F.lit(True).alias("_hit"),
    )
    j = bills.join(t, "id", "left")
    hit = F.coalesce("_hit", F.lit(False))
    cols = []
    for c in bills.columns:
        if c == "reminder_count":
            cols.append(F.when(hit, F.col("_rc")).otherwise(F.col(c)).alias(c))
        elif c == "last_reminder_date":
            cols.append(F.when(hit, F.col("_lr")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def reminders_from_outbox(outbox: DataFrame, as_of) -> DataFrame:
    """Reminder requests for every outbox row that has a link, dated as_of, ordered by bill id."""
    day = to_datetime(as_of).strftime("%Y-%m-%d")
    return outbox.where(F.col("error").isNull()).select(
        F.col("bill_id").alias("seq"), "bill_id", F.lit(day).alias("reminder_date")
    )

