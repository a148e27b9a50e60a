"""Bills as seen by the front desk and by collections: the register, due tags, searches and dues.

The register is bills inner-joined to customers; bills whose customer is NULL or
gone are left out there (and listed by orphan_bills). Figures per customer
aggregate bills per customer_id before meeting the customers table, so the
reseller account with a large share of all bills is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import (
    bill_is_open,
    bill_is_paid,
    exactly,
    literal,
    strip_text,
    sum0,
    to_datetime,
    upper_is,
)

DEC28 = "decimal(28,2)"


def register(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Bills of existing customers with the customer's current name as `name`."""
    names = customers.select(F.col("id").alias("_cid"), F.col("name"))
    return bills.join(names, bills.customer_id == names._cid, "inner").drop("_cid")


def bill_register(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Every registered bill for display, newest created_at first, then id descending."""
    reg = register(bills, customers)
    return reg.select(
        "id",
        "name",
        "bill_month",
        "amount",
        "due_date",
        "status",
        F.coalesce("payment_method", F.lit("")).alias("payment_method"),
        F.coalesce("receipt_no", F.lit("")).alias("receipt_no"),
        F.coalesce(F.date_format("payment_date", "yyyy-MM-dd HH:mm:ss"), F.lit("")).alias("payment_date"),
        F.coalesce("reminder_count", F.lit(0)).cast("int").alias("reminder_count"),
        F.coalesce(F.date_format("last_reminder_date", "yyyy-MM-dd"), F.lit("")).alias("last_reminder_date"),
        "created_at",
    ).orderBy(F.desc("created_at"), F.desc("id")).drop("created_at")


def bill_due_tags(bills: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """paid / overdue / due_soon / unpaid per registered bill relative to as_of, plus whether it is actionable."""
    today = literal(to_datetime(as_of).date())
    reg = bills.join(
        customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi"
    )
    d = F.datediff("due_date", today)
    tag = (
        F.when(bill_is_paid("status"), "paid")
        .when(d < 0, "overdue")
        .when(d <= 2, "due_soon")
        .otherwise("unpaid")
    )
    return reg.select(
        F.col("id").alias("bill_id"),
        tag.alias("tag"),
        d.cast("int").alias("days_left"),
        upper_is("status", "UNPAID").alias("actionable"),
    )


def bill_lookup(bills: DataFrame, payment_requests: DataFrame) -> DataFrame:
    """Core fields of every bill named by a payment request, whether or not its customer exists."""
    ids = payment_requests.where(F.col("bill_id").isNotNull()).select(F.col("bill_id").alias("id")).distinct()
    return bills.join(ids, "id", "left_semi").select(
        "id", "customer_id", "bill_month", "amount", "due_date", "status"
    )


def bill_search(bills: DataFrame, customers: DataFrame, status_filter: str = "UNPAID", q: str = "") -> DataFrame:
    """Registered bills filtered by upper-cased status ('ALL' keeps all) and a name or id substring."""
    reg = register(bills, customers)
    if status_filter != "ALL":
        reg = reg.where(upper_is("status", status_filter))
    needle = F.lower(strip_text(F.lit(q)))
    match = F.coalesce(F.lower("name").contains(needle), F.lit(False)) | F.col("id").cast("string").contains(needle)
    reg = reg.where((needle == "") | match)
    return reg.select("id", "name", "bill_month", "amount", "status")


def orphan_bills(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Bills whose customer_id is NULL or matches no customer."""
    ids = customers.select(F.col("id").alias("customer_id"))
    return bills.join(ids, "customer_id", "left_anti").select(
        "id", "customer_id", "bill_month", "amount", "status"
    )


def duplicate_bill_months(bills: DataFrame) -> DataFrame:
    """(customer_id, bill_month) pairs holding more than one bill, with how many are exactly PAID."""
    return (
        bills.where(F.col("customer_id").isNotNull() & F.col("bill_month").isNotNull())
        .groupBy("customer_id", "bill_month")
        .agg(F.count(F.lit(1)).alias("bills"), F.count_if(exactly("status", "PAID")).alias("paid_bills"))
        .where(F.col("bills") > 1)
    )


def receipt_number_conflicts(bills: DataFrame) -> DataFrame:
    """Stripped receipt numbers found on two or more bills, with the smallest bill id."""
    key = strip_text("receipt_no")
    return (
        bills.select(key.alias("receipt_no"), "id")
        .where(F.col("receipt_no").isNotNull() & (F.col("receipt_no") != ""))
        .groupBy("receipt_no")
        .agg(F.count(F.lit(1)).alias("bills"), F.min("id").alias("first_bill_id"))
        .where(F.col("bills") >= 2)
    )


def receivables_aging(bills: DataFrame, as_of) -> DataFrame:
    """Open bills per customer and days-past-due bucket (current, 1-30, 31-60, 61-90, 90+)."""
    today = literal(to_datetime(as_of).date())
    days = F.datediff(today, "due_date")
    bucket = (
        F.when(days <= 0, "current")
        .when(days <= 30, "1-30")
        .when(days <= 60, "31-60")
        .when(days <= 90, "61-90")
        .otherwise("90+")
    )
    return (
        bills.where(bill_is_open("status") & F.col("customer_id").isNotNull() & F.col("due_date").isNotNull())
        .groupBy("customer_id", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("bills"), sum0("amount").cast(DEC28).alias("amount"))
    )


def _dues_per_customer(bills: DataFrame) -> DataFrame:
    paid = bill_is_paid("status")
    return bills.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        sum0("amount").alias("billed"),
        sum0(F.when(paid, F.col("amount"))).alias("paid"),
        F.count_if(~paid).alias("open_bills"),
        sum0(F.when(~paid, F.col("amount"))).alias("open_amount"),
    )


def customer_balance_statement(customers: DataFrame, bills: DataFrame) -> DataFrame:
    """Per customer (all of them): billed, paid, outstanding and number of open bills."""
    dues = _dues_per_customer(bills)
    zero = F.lit(0).cast(DEC28)
    out = customers.select(F.col("id").alias("customer_id")).join(dues, "customer_id", "left")
    billed = F.coalesce(F.col("billed").cast(DEC28), zero)
    paid = F.coalesce(F.col("paid").cast(DEC28), zero)
    return out.select(
        "customer_id",
        billed.alias("billed"),
        paid.alias("paid"),
        (billed - paid).cast(DEC28).alias("outstanding"),
        F.coalesce("open_bills", F.lit(0)).cast("bigint").alias("open_bills"),
    )


def lapsed_customers_with_dues(customers: DataFrame, bills: DataFrame) -> DataFrame:
    """Customers whose status is NULL or not exactly ACTIVE and who still have open bills."""
    dues = _dues_per_customer(bills).where(F.col("open_bills") > 0)
    lapsed = customers.where(~exactly("status", "ACTIVE")).select(
        F.col("id").alias("customer_id"), "name", "status"
    )
    return lapsed.join(dues, "customer_id", "inner").select(
        "customer_id", "name", "status", "open_bills", F.col("open_amount").cast(DEC28).alias("open_amount")
    )


def suspension_candidates(customers: DataFrame, bills: DataFrame, as_of, min_overdue: int = 2) -> DataFrame:
    """ACTIVE customers with at least `min_overdue` open bills past their due date."""
    today = literal(to_datetime(as_of).date())
    overdue = (
        bills.where(bill_is_open("status") & (F.col("due_date") < today) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("overdue_bills"),
            sum0("amount").cast(DEC28).alias("overdue_amount"),
            F.min("due_date").alias("oldest_due"),
        )
        .where(F.col("overdue_bills") >= min_overdue)
    )
    active = customers.where(F.col("status") == "ACTIVE").select(F.col("id").alias("customer_id"), "name")
    return active.join(overdue, "customer_id", "inner").select(
        "customer_id", "name", "overdue_bills", "overdue_amount", "oldest_due"
    )


def top_paying_customers(bills: DataFrame, customers: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the largest paid bill totals, ties by smaller id, ranked 1..k.

    Totals are aggregated per customer, then Spark keeps the top k with a
    per-partition bounded heap (TakeOrderedAndProject); the final numbering runs
    over at most k rows.
    """
    totals = (
        bills.where(bill_is_paid("status") & F.col("amount").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("amount").cast(DEC28).alias("paid_total"))
    )
    named = totals.join(customers.select(F.col("id").alias("customer_id"), "name"), "customer_id", "inner")
    top = named.orderBy(F.desc("paid_total"), F.asc("customer_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("paid_total"), F.asc("customer_id")))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "name", "paid_total")


def bill_ledger_reconciliation(bills: DataFrame, ledger: DataFrame) -> DataFrame:
    """Paid bills and ledger postings that disagree, with the first issue that applies.

    Postings are reduced to one row per bill_id before the full outer join, so
    both join sides have unique keys and no task receives a hot key.
    """
    # Copies of an entry share its bill_id, so one shuffle by bill_id serves the
    # de-duplication, the per-bill totals and the join with bills.
    postings = (
        ledger.where(F.col("bill_id").isNotNull())
        .select("id", "bill_id", "amount")
        .repartition("bill_id")
        .dropDuplicates(["bill_id", "id"])
        .groupBy("bill_id")
        .agg(F.count(F.lit(1)).alias("postings"), sum0("amount").cast(DEC28).alias("posted"))
    )
    b = bills.select(
        F.col("id").alias("_bid"), F.col("amount").alias("bill_amount"), bill_is_paid("status").alias("_paid")
    )
    j = b.join(postings, b._bid == postings.bill_id, "full_outer")
    j = j.where(F.col("_paid") | F.col("bill_id").isNotNull())
    n = F.coalesce("postings", F.lit(0))
    posted = F.coalesce("posted", F.lit(0).cast(DEC28))
    mismatch = F.coalesce(posted != F.col("bill_amount"), F.lit(False)) | F.col("bill_amount").isNull()
    issue = (
        F.when(F.col("_bid").isNull(), "unknown_bill")
        .when(F.col("_paid") & (n == 0), "missing_posting")
        .when(~F.col("_paid") & (n > 0), "posted_unpaid")
        .when(n > 1, "double_posting")
        .when(mismatch, "amount_mismatch")
    )
    return j.select(
        F.coalesce("_bid", "bill_id").alias("bill_id"),
        "bill_amount",
        posted.alias("posted"),
        n.cast("bigint").alias("postings"),
        issue.alias("issue"),
    ).where(F.col("issue").isNotNull())


def reminder_schedule(bills: DataFrame, as_of, min_gap_days: int = 3) -> DataFrame:
    """Open bills past their due date that are due another reminder.

    A bill whose upper-cased status is UNPAID and whose due date is before the
    day of as_of qualifies when it was never reminded or its last reminder is at
    least `min_gap_days` old. Returns bill_id, customer_id, days_overdue,
    reminders_sent and last_reminder_date.
    """
    today = literal(to_datetime(as_of).date())
    last = F.col("last_reminder_date")
    due = (
        upper_is("status", "UNPAID")
        & (F.col("due_date") < today)
        & (last.isNull() | (F.datediff(today, last) >= min_gap_days))
    )
    return bills.where(due).select(
        F.col("id").alias("bill_id"),
        "customer_id",
        F.datediff(today, "due_date").alias("days_overdue"),
        F.coalesce("reminder_count", F.lit(0)).cast("int").alias("reminders_sent"),
        "last_reminder_date",
    )
