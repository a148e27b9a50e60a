"""Billing and settlement: the monthly run, bill requests, settling payments and posting income.

Each operator returns the outcome rows and the new table(s); writing and
publishing them together is left to the jobs in `subledger.plans`. New ids are
deterministic (high-water mark + rank), so a retried or restarted run produces
exactly the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import vocabulary as V
from ..functions.ids import assign_ids, high_water_mark
from ..functions.text import (
    bill_is_paid,
    exactly,
    literal,
    parse_money,
    parse_ymd,
    strip_text,
    to_date,
    to_datetime,
)
from ..schemas import BILLS, MONEY
from .validation import bill_request_error, receipt_missing

BILL_COLUMNS = [f.name for f in BILLS.fields]


def _new_bill_rows(rows: DataFrame, month: str, now, amount: Column, due: Column) -> DataFrame:
    """Unpaid bills for `rows` (carrying id and customer_id) with defaults for the other fields."""
    zero = F.lit(0).cast(MONEY)
    values = {
        "id": F.col("id"),
        "customer_id": F.col("customer_id"),
        "bill_month": F.lit(month),
        "amount": amount.cast(MONEY),
        "due_date": due.cast("date"),
        "status": F.lit("UNPAID"),
        "payment_method": F.lit(None).cast("string"),
        "payment_date": F.lit(None).cast("timestamp_ntz"),
        "created_at": literal(now),
        "reminder_count": F.lit(0),
        "last_reminder_date": F.lit(None).cast("date"),
        "tax": zero,
        "discount": zero,
        "receipt_no": F.lit(None).cast("string"),
    }
    return rows.select(*[values[c].alias(c) for c in BILL_COLUMNS])


def _month_summary(bills: DataFrame, month: str) -> DataFrame:
    """Per customer: how many bills they hold in `month` and how many are not exactly PAID."""
    return (
        bills.where(F.col("bill_month") == month)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_bills"), F.count_if(~exactly("status", "PAID")).alias("_open"))
    )


def billing_run(
    customers: DataFrame, bills: DataFrame, as_of, due_date=None, base_id: Column | int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Upserts one bill for the as_of month for every customer whose status is exactly ACTIVE.

    Returns (outcomes, new bills). A customer with no bill that month gets a new
    UNPAID bill (inserted); otherwise each of their bills not exactly PAID gets the
    monthly amount and due date (updated); if all are PAID nothing changes (locked).
    Only the month's slice of the bills table is joined; other rows pass through.
    """
    now = to_datetime(as_of)
    month = now.strftime("%Y-%m")
    due = to_date(due_date) if due_date is not None else (now.date() + dt.timedelta(days=10))
    base = high_water_mark(bills) if base_id is None else base_id

    active = customers.where(F.col("status") == "ACTIVE").select(F.col("id").alias("customer_id"), "monthly_amount")
    summary = _month_summary(bills, month)
    # Classified once: the outcomes, the id assignment and the new rows all read it.
    classified = active.join(summary, "customer_id", "left").checkpoint()
    outcome = (
        F.when(F.col("_bills").isNull(), "inserted").when(F.col("_open") > 0, "updated").otherwise("locked")
    )
    outcomes = classified.select("customer_id", outcome.alias("outcome"))

    inserts = assign_ids(classified.where(F.col("_bills").isNull()), "customer_id", base, "id")
    new_rows = _new_bill_rows(inserts, month, now, F.col("monthly_amount"), literal(due))

    in_month = F.col("bill_month").eqNullSafe(month)
    rest = bills.where(~in_month)
    slice_ = bills.where(in_month).join(
        active.select("customer_id", F.col("monthly_amount").alias("_amount"), F.lit(True).alias("_active")),
        "customer_id",
        "left",
    )
    touch = F.coalesce("_active", F.lit(False)) & ~exactly("status", "PAID")
    updated = slice_.select(
        *[
            F.when(touch, F.col("_amount")).otherwise(F.col(c)).alias(c)
            if c == "amount"
            else F.when(touch, literal(due)).otherwise(F.col(c)).alias(c)
            if c == "due_date"
            else F.col(c)
            for c in BILL_COLUMNS
        ]
    )
    new_bills = rest.select(*BILL_COLUMNS).unionByName(updated).unionByName(new_rows)
    return outcomes, new_bills


def bill_maintenance(
    bills: DataFrame, bill_requests: DataFrame, as_of, base_id: Column | int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Applies bill create and edit requests as if one at a time in seq order.

    create upserts the as_of month's bill of a customer (insert when none exists,
    else overwrite amount and due date of its bills not exactly PAID, or locked);
    edit overwrites one bill by id if its status is exactly UNPAID. Returns
    (outcomes, new bills). Statuses never change here, so each request's outcome
    depends only on what existed at its seq: original bills, or the bill inserted
    by the first valid create of that customer.
    """
    now = to_datetime(as_of)
    month = now.strftime("%Y-%m")
    base = high_water_mark(bills) if base_id is None else base_id
    req = bill_requests.withColumn("error", bill_request_error()).withColumn(
        "_amount", parse_money("amount")
    ).withColumn("_due", parse_ymd("due_date"))
    op = F.col("op")
    valid = F.col("error").isNull()

    creates = req.where((op == "create") & valid)
    summary = _month_summary(bills, month)
    per_customer = creates.groupBy("customer_id").agg(
        F.min("seq").alias("_first"),
        F.max_by(F.struct("_amount", "_due", "seq"), "seq").alias("_last"),
    )
    per_customer = per_customer.join(summary, "customer_id", "left").checkpoint()
    inserting = per_customer.where(F.col("_bills").isNull()).select("customer_id", F.col("_first").alias("seq"))
    inserted = assign_ids(inserting, "seq", base, "_new_id")

    # Smallest bill id a create would change for customers who already hold bills this month.
    first_open = (
        bills.where((F.col("bill_month") == month) & ~exactly("status", "PAID"))
        .groupBy("customer_id")
        .agg(F.min("id").alias("_first_open"))
    )
    c = creates.join(per_customer.select("customer_id", "_first", "_bills", "_open"), "customer_id", "left").join(
        first_open, "customer_id", "left"
    ).join(inserted.select("customer_id", "_new_id"), "customer_id", "left")
    c_outcome = (
        F.when(F.col("_bills").isNull() & (F.col("seq") == F.col("_first")), "inserted")
        .when(F.col("_bills").isNull(), "updated")
        .when(F.col("_open") > 0, "updated")
        .otherwise("locked")
    )
    c_bill = F.when(F.col("_bills").isNull(), F.col("_new_id")).when(F.col("_open") > 0, F.col("_first_open"))
    create_out = c.select("seq", "op", c_outcome.alias("outcome"), "error", c_bill.alias("bill_id"))

    # Edits: the bill exists at seq if it is an original bill, or a new one inserted before seq.
    edits = req.where((op != "create") & valid & F.col("bill_id").isNotNull())
    originals = bills.select(F.col("id").alias("bill_id"), F.col("status").alias("_status")).join(
        edits.select("bill_id").distinct(), "bill_id", "left_semi"
    ).withColumn("_born", F.lit(None).cast("bigint"))
    fresh = inserted.select(
        F.col("_new_id").alias("bill_id"), F.lit("UNPAID").alias("_status"), F.col("seq").alias("_born")
    )
    known = originals.unionByName(fresh)
    e = edits.join(known.withColumn("_known", F.lit(True)), "bill_id", "left")
    alive = F.col("_known").isNotNull() & (F.col("_born").isNull() | (F.col("seq") > F.col("_born")))
    ok = alive & exactly("_status", "UNPAID")
    e_outcome = F.when(~alive, "not_found").when(~exactly("_status", "UNPAID"), "refused").otherwise("updated")
    edit_out = e.select("seq", "op", e_outcome.alias("outcome"), "error", F.when(ok, F.col("bill_id")).alias("bill_id"))

    rest_out = req.where(~((op == "create") & valid) & ~((op != "create") & valid & F.col("bill_id").isNotNull())).select(
        "seq", "op", F.when(~valid, "invalid").otherwise("not_found").alias("outcome"), "error",
        F.lit(None).cast("bigint").alias("bill_id"),
    )
    outcomes = create_out.unionByName(edit_out).unionByName(rest_out)

    # Final values: the latest applicable request per bill, from creates or edits.
    edit_vals = e.where(ok).select("bill_id", F.struct("_amount", "_due", "seq").alias("_v"))
    last_edit = edit_vals.groupBy("bill_id").agg(F.max_by("_v", "_v.seq").alias("_e"))
    last_create = per_customer.select("customer_id", F.col("_last").alias("_c"))

    new_rows = _new_bill_rows(
        inserted.join(per_customer.select("customer_id", "_last"), "customer_id").withColumnRenamed("_new_id", "id"),
        month, now, F.col("_last._amount"), F.col("_last._due"),
    )
    current = bills.select(*BILL_COLUMNS).unionByName(new_rows)
    in_month = F.col("bill_month").eqNullSafe(month)
    # Only the month's slice meets the per-customer creates; the rest of the table passes by.
    month_part = current.where(in_month).join(last_create, "customer_id", "left")
    other_part = current.where(~in_month).withColumn("_c", F.lit(None).cast(last_create.schema["_c"].dataType))
    j = month_part.unionByName(other_part).join(last_edit.withColumnRenamed("bill_id", "id"), "id", "left")
    create_applies = in_month & ~exactly("status", "PAID") & F.col("_c").isNotNull()
    c_seq = F.when(create_applies, F.col("_c.seq"))
    e_seq = F.col("_e.seq")
    use_edit = e_seq.isNotNull() & (c_seq.isNull() | (e_seq > c_seq))
    use_create = ~use_edit & c_seq.isNotNull()
    new_bills = j.select(
        *[
            F.when(use_edit, F.col("_e._amount")).when(use_create, F.col("_c._amount")).otherwise(F.col(c)).alias(c)
            if c == "amount"
            else F.when(use_edit, F.col("_e._due")).when(use_create, F.col("_c._due")).otherwise(F.col(c)).alias(c)
            if c == "due_date"
            else F.col(c)
            for c in BILL_COLUMNS
        ]
    )
    return outcomes, new_bills


def settle_bills(
    bills: DataFrame,
    customers: DataFrame,
    payment_requests: DataFrame,
    ledger: DataFrame,
    as_of,
    base_id: Column | int | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Settles bills from `settle` requests in seq order; returns (outcomes, new bills, new ledger rows).

    Rules, first failing wins: no bill id 'Select a bill' (invalid); unknown bill
    (not_found); upper-cased status PAID, or settled earlier in the batch, 'Bill
    already paid' (refused); blank receipt 'Receipt number required' (invalid).
    Per bill, the settling request is the smallest seq with a receipt, found by
    a map-side-combinable min_by, so a bill named many times stays cheap.
    """
    now = to_datetime(as_of)
    base = high_water_mark(ledger) if base_id is None else base_id
    req = payment_requests.where(F.col("kind") == "settle").select(
        "seq", "bill_id", "payment_method", "receipt_no", receipt_missing().alias("_no_receipt")
    )
    info = bills.select(
        F.col("id").alias("bill_id"), F.col("customer_id").alias("_cid"), F.col("amount").alias("_amount"),
        bill_is_paid("status").alias("_was_paid"), F.lit(True).alias("_exists"),
    )
    # Requests with their bill's facts, decided once and read by every output.
    r = req.join(info, "bill_id", "left").checkpoint()
    candidates = r.where(F.col("_exists").isNotNull() & ~F.col("_was_paid") & ~F.col("_no_receipt"))
    winners = candidates.groupBy("bill_id").agg(
        F.min_by(F.struct("seq", "payment_method", "receipt_no"), "seq").alias("_w")
    )
    r = r.join(winners, "bill_id", "left")
    win_seq = F.col("_w.seq")
    outcome = (
        F.when(F.col("bill_id").isNull(), "invalid")
        .when(F.col("_exists").isNull(), "not_found")
        .when(F.col("_was_paid") | (win_seq.isNotNull() & (F.col("seq") > win_seq)), "refused")
        .when(F.col("_no_receipt"), "invalid")
        .otherwise("settled")
    )
    error = (
        F.when(F.col("bill_id").isNull(), V.SELECT_A_BILL)
        .when(F.col("_exists").isNull(), F.lit(None))
        .when(F.col("_was_paid") | (win_seq.isNotNull() & (F.col("seq") > win_seq)), V.BILL_ALREADY_PAID)
        .when(F.col("_no_receipt"), V.RECEIPT_REQUIRED)
    )
    outcomes = r.select("seq", "bill_id", outcome.alias("outcome"), error.cast("string").alias("error"))

    settled = winners.join(info, "bill_id", "inner")
    names = customers.select(F.col("id").alias("_cid"), F.col("name").alias("_name"))
    posted = assign_ids(
        settled.join(names, "_cid", "left").select(
            F.col("_w.seq").alias("seq"), "bill_id", "_amount", "_name", F.col("_w.payment_method").alias("_method")
        ),
        "seq",
        base,
        "id",
    )
    ts = literal(now)
    ledger_rows = posted.select(
        "id",
        F.lit(V.LEDGER_TYPE).alias("type"),
        F.lit(V.LEDGER_CATEGORY).alias("category"),
        F.col("_amount").alias("amount"),
        F.concat(F.lit(V.NOTE_PREFIX), F.col("bill_id").cast("string"), F.lit(V.NOTE_SUFFIX)).alias("note"),
        ts.alias("date"),
        "bill_id",
        ts.alias("payment_date"),
        ts.alias("created_at"),
        F.coalesce("_name", F.lit(V.UNKNOWN_PAYER)).alias("customer"),
        F.col("_method").alias("payment_method"),
    )

    w = winners.select(F.col("bill_id").alias("id"), "_w")
    j = bills.join(w, "id", "left")
    hit = F.col("_w").isNotNull()
    repl = {
        "status": F.lit("PAID"),
        "payment_method": F.col("_w.payment_method"),
        "payment_date": ts,
        "receipt_no": strip_text(F.col("_w.receipt_no")),
    }
    new_bills = j.select(
        *[F.when(hit, repl[c]).otherwise(F.col(c)).alias(c) if c in repl else F.col(c) for c in BILL_COLUMNS]
    )
    return outcomes, new_bills, ledger_rows


def post_income(payment_requests: DataFrame, as_of, ledger: DataFrame | None = None, base_id=None) -> DataFrame:
    """New ledger lines for every `post` request, unchecked and not idempotent, with new ids by seq.

    Returns seq plus the 11 ledger columns.
    """
    now = to_datetime(as_of)
    posts = payment_requests.where(F.col("kind") == "post")
    if base_id is None:
        base_id = high_water_mark(ledger) if ledger is not None else 0
    numbered = assign_ids(posts, "seq", base_id, "_new_id")
    ts = literal(now)
    return numbered.select(
        "seq",
        F.col("_new_id").alias("id"),
        F.lit(V.LEDGER_TYPE).alias("type"),
        F.lit(V.LEDGER_CATEGORY).alias("category"),
        parse_money("amount").alias("amount"),
        F.concat(F.lit(V.NOTE_PREFIX), F.coalesce(F.col("bill_id").cast("string"), F.lit("None")), F.lit(V.NOTE_SUFFIX)).alias("note"),
        ts.alias("date"),
        "bill_id",
        ts.alias("payment_date"),
        ts.alias("created_at"),
        "customer",
        "payment_method",
    )


def ledger_backfill(
    bills: DataFrame, customers: DataFrame, ledger: DataFrame, as_of, base_id: Column | int | None = None
) -> DataFrame:
    """Ledger lines for paid bills that were never posted, one per bill, with new ids in bill id order.

    A bill is paid when its upper-cased status is PAID; it is unposted when no
    ledger entry names it. Each line carries the bill's amount, payment date
    (as_of when the bill has none) and method, the customer's current name (or
    the unknown-payer label) and created_at as_of, like a settlement posting.
    Bills and postings meet in an anti join on bill id, so no key is hot.
    """
    now = literal(to_datetime(as_of))
    base = high_water_mark(ledger) if base_id is None else base_id
    posted = ledger.where(F.col("bill_id").isNotNull()).select(F.col("bill_id").alias("id"))
    missing = bills.where(bill_is_paid("status")).join(posted, "id", "left_anti")
    names = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("_name"))
    rows = missing.join(names, "customer_id", "left").select(
        F.col("id").alias("bill_id"), "amount", "payment_date", "payment_method", "_name"
    )
    numbered = assign_ids(rows, "bill_id", base, "id")
    paid_at = F.coalesce("payment_date", now)
    return numbered.select(
        "id",
        F.lit(V.LEDGER_TYPE).alias("type"),
        F.lit(V.LEDGER_CATEGORY).alias("category"),
        "amount",
        F.concat(F.lit(V.NOTE_PREFIX), F.col("bill_id").cast("string"), F.lit(V.NOTE_SUFFIX)).alias("note"),
        paid_at.alias("date"),
        "bill_id",
        paid_at.alias("payment_date"),
        now.alias("created_at"),
        F.coalesce("_name", F.lit(V.UNKNOWN_PAYER)).alias("customer"),
        "payment_method",
    )
