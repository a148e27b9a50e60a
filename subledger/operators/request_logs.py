"""The request logs of all forms applied together, in the order in which the requests were made.

A request may depend on one made a moment before in another log: a customer can't
be deleted once billed, a bill can't be edited once settled, and a ledger line
names the payer as they were called on that day. Instead of replaying requests,
the moments that others depend on are worked out first, for all rows at once:

1. every request gets its place in the common order;
2. a bill is born with the first valid request to create it, and settled by the
   first valid payment after that;
3. with these two places per bill, each request's outcome follows from its own
   place, and a value at some moment is the last one written before it.

All steps are joins and aggregates by bill, customer or expense. Values at a moment
come from `with_latest_before`, which spreads a busy customer over several tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import vocabulary as V
from ..functions.asof import with_latest_before
from ..functions.ids import assign_ids, with_positions
from ..functions.text import bill_is_paid, exactly, month_of, parse_money, parse_ymd, strip_text
from ..schemas import BILLS, LEDGER, MONEY
from .maintenance import customer_maintenance, expense_maintenance
from .validation import bill_request_error, receipt_missing

LOGS = ("customer", "bill", "payment", "reminder", "expense")
_BEFORE, _NEVER = -1, (1 << 62)  # places before the first request and after the last
_KEY = ["customer_id", "bill_month"]


@dataclass
class AppliedLogs:
    """What applying the logs gives: one outcome per request, the new tables and the new ledger lines."""

    outcomes: DataFrame
    customers: DataFrame
    bills: DataFrame
    expenses: DataFrame
    ledger_lines: DataFrame


def in_common_order(logs: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The logs with seq replaced by the place among all requests, and (log, log_seq, seq) to find them again."""
    heads = [
        logs[name].select(F.lit(name).alias("log"), F.lit(rank).alias("_rank"), F.col("seq").alias("log_seq"), "requested_at")
        for rank, name in enumerate(LOGS)
    ]
    order = with_positions(reduce(DataFrame.unionByName, heads), "requested_at", "_rank", "log_seq", name="seq")
    order = order.select("log", "log_seq", "seq").checkpoint()
    placed = {
        name: logs[name].withColumnRenamed("seq", "log_seq").join(order.where(F.col("log") == name).drop("log"), "log_seq").checkpoint()
        for name in LOGS
    }
    return placed, order


def _new_bills(bills: DataFrame, creates: DataFrame, base: Column | int) -> DataFrame:
    """Bills that the first valid request for a customer and month inserts, with `born`, its place."""
    first = creates.groupBy(*_KEY).agg(F.min_by(F.struct("seq", "_amount", "_due", "requested_at"), "seq").alias("_first"))
    held = bills.select(*_KEY).join(first, _KEY, "left_semi").distinct()
    rows = first.join(held, _KEY, "left_anti").select(*_KEY, "_first.*")
    zero = F.lit(0).cast(MONEY)
    values = {
        "amount": F.col("_amount"), "due_date": F.col("_due"), "status": F.lit("UNPAID"), "created_at": F.col("requested_at"),
        "reminder_count": F.lit(0), "tax": zero, "discount": zero,
    }
    return assign_ids(rows, "seq", base).select(
        *[values.get(f.name, F.col(f.name) if f.name in ("id", *_KEY) else F.lit(None)).cast(f.dataType).alias(f.name) for f in BILLS],
        F.col("seq").alias("born"),
    ).checkpoint()


def _payments(payments: DataFrame, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes of payment requests, and per settled bill the request that settles it."""
    settles = payments.where(F.col("kind") == "settle").withColumn("_no_receipt", receipt_missing())
    asked = settles.join(facts, "bill_id", "left").withColumn("_found", F.coalesce(F.col("seq") > F.col("born"), F.lit(False)))
    settling = asked.where(F.col("_found") & ~F.col("_was_paid") & ~F.col("_no_receipt")).groupBy("bill_id").agg(
        F.min_by(F.struct("seq", "payment_method", "receipt_no", "requested_at"), "seq").alias("_paid")
    ).checkpoint()
    paid = F.col("_was_paid") | F.coalesce(F.col("seq") > F.col("_paid.seq"), F.lit(False))
    cases = [
        (F.col("bill_id").isNull(), "invalid", V.SELECT_A_BILL), (~F.col("_found"), "not_found", None),
        (paid, "refused", V.BILL_ALREADY_PAID), (F.col("_no_receipt"), "invalid", V.RECEIPT_REQUIRED), (F.lit(True), "settled", None),
    ]
    pick = lambda i: F.coalesce(*[F.when(c[0], F.struct(F.lit(c[1]), F.lit(c[2]).cast("string"))) for c in cases])[f"col{i}"]
    outcomes = asked.join(settling, "bill_id", "left").select("seq", pick(1).alias("outcome"), pick(2).alias("error"))
    others = payments.where(~exactly("kind", "settle")).select(
        "seq", F.when(exactly("kind", "post"), "posted").otherwise("invalid").alias("outcome"), F.lit(None).cast("string").alias("error")
    )
    return outcomes.unionByName(others), settling


def apply_request_logs(
    logs: dict[str, DataFrame], customers: DataFrame, bills: DataFrame, expenses: DataFrame, last_ids: dict[str, Column | int],
    all_customers: DataFrame | None = None, all_bills: DataFrame | None = None,
) -> AppliedLogs:
    """Applies the requests of `logs` (by the names in LOGS) as if one at a time.

    Requests are ordered by requested_at, then by log, then by seq, and each counts as
    made at its requested_at. `customers`, `bills` and `expenses` are the rows that may
    change; if those are only parts of the tables, `all_customers` and `all_bills` are
    the whole ones. `last_ids` has the highest id that customers, bills, expenses and
    ledger_entries ever had. Outcomes have log, seq, outcome, error and new_id.
    """
    all_customers = customers if all_customers is None else all_customers
    all_bills = bills if all_bills is None else all_bills
    placed, order = in_common_order(logs)
    asked = placed["bill"].withColumns({
        "error": bill_request_error(), "_amount": parse_money("amount"), "_due": parse_ymd("due_date"), "bill_month": month_of("requested_at"),
    }).checkpoint()
    valid, is_create = F.col("error").isNull(), exactly("op", "create")
    creates, edits = asked.where(valid & is_create), asked.where(valid & ~is_create)
    born = _new_bills(bills, creates, last_ids["bills"])
    current = bills.withColumn("born", F.lit(_BEFORE).cast("long")).unionByName(born)

    # What the requests for a bill need to know of it.
    named = reduce(DataFrame.unionByName, [p.select("bill_id") for p in (edits, placed["payment"], placed["reminder"])]).distinct()
    facts = current.select(
        F.col("id").alias("bill_id"), "born", bill_is_paid("status").alias("_was_paid"), exactly("status", "UNPAID").alias("_unpaid")
    ).join(named, "bill_id", "left_semi").checkpoint()
    payment_outcomes, settling = _payments(placed["payment"], facts)
    settled_at = settling.select("bill_id", F.col("_paid.seq").alias("_settled"))
    found = F.coalesce(F.col("seq") > F.col("born"), F.lit(False))

    edits = edits.join(facts, "bill_id", "left").join(settled_at, "bill_id", "left").withColumn(
        "outcome", F.when(~found, "not_found").when(F.col("_unpaid") & (F.col("seq") < F.coalesce("_settled", F.lit(_NEVER))), "updated")
        .otherwise("refused"),
    )
    reminders = placed["reminder"].join(facts, "bill_id", "left").withColumn("outcome", F.when(found, "recorded").otherwise("not_found"))

    # A bill takes requests to create it again until it is settled; one stored as paid takes none.
    closed = F.when(exactly("status", "PAID"), _BEFORE).otherwise(F.coalesce("_settled", F.lit(_NEVER))).cast("long")
    same_month = current.join(creates.select(*_KEY).distinct(), _KEY, "left_semi").join(
        settled_at.withColumnRenamed("bill_id", "id"), "id", "left"
    ).select("id", *_KEY, "born", closed.alias("seq")).checkpoint()
    until = same_month.groupBy(*_KEY).agg(F.max("seq").alias("_open_until"), F.max("born").alias("_born"))
    creates_out = creates.join(until, _KEY).select(
        "seq", F.when(F.col("seq") == F.col("_born"), "inserted").when(F.col("seq") < F.col("_open_until"), "updated").otherwise("locked")
        .alias("outcome"), "error",
    )
    value = F.struct("seq", F.col("_amount").alias("amount"), F.col("_due").alias("due_date"))
    written = creates.select(*_KEY, "seq", F.lit(None).cast("long").alias("id"), value.alias("_value"))
    looked_up = same_month.select(*_KEY, "seq", "id").withColumn("_value", F.lit(None).cast(written.schema["_value"].dataType))
    last_create = with_latest_before(written.unionByName(looked_up), _KEY, "seq", "_value", "_create").where(F.col("id").isNotNull())
    last_edit = edits.where("outcome = 'updated'").groupBy(F.col("bill_id").alias("id")).agg(F.max_by(value, "seq").alias("_edit"))
    reminded = reminders.where("outcome = 'recorded'").groupBy(F.col("bill_id").alias("id")).agg(
        F.count(F.lit(1)).alias("_reminders"), F.max_by(F.struct(parse_ymd("reminder_date").alias("day")), "seq").alias("_reminded")
    )
    rows = (
        current.join(last_create.select("id", "_create"), "id", "left").join(last_edit, "id", "left").join(reminded, "id", "left")
        .join(settling.withColumnRenamed("bill_id", "id"), "id", "left")
        .withColumn("_change", F.greatest("_create", "_edit"))  # the later one, as structs compare by seq first
    )
    changes = {
        **{c: (F.col("_change").isNotNull(), F.col(f"_change.{c}")) for c in ("amount", "due_date")},
        "status": (F.col("_paid").isNotNull(), F.lit("PAID")),
        "payment_method": (F.col("_paid").isNotNull(), F.col("_paid.payment_method")),
        "payment_date": (F.col("_paid").isNotNull(), F.col("_paid.requested_at")),
        "receipt_no": (F.col("_paid").isNotNull(), strip_text("_paid.receipt_no")),
        "reminder_count": (F.col("_reminders").isNotNull(), (F.coalesce("reminder_count", F.lit(0)) + F.col("_reminders")).cast("int")),
        "last_reminder_date": (F.col("_reminded").isNotNull(), F.col("_reminded.day")),
    }
    new_bills = rows.select(*[
        F.when(changes[f.name][0], changes[f.name][1]).otherwise(F.col(f.name)).alias(f.name) if f.name in changes else F.col(f.name)
        for f in BILLS
    ]).checkpoint()

    first_bills = born.groupBy(F.col("customer_id").alias("id")).agg(F.min("born").alias("since"))
    customer_out, new_customers = customer_maintenance(customers, placed["customer"], all_bills, last_ids["customers"], first_bills)
    customer_out = customer_out.checkpoint()
    expense_out, new_expenses = expense_maintenance(expenses, placed["expense"], F.col("requested_at"), last_ids["expenses"])
    payers = _payers(all_customers, placed["customer"], customer_out, new_bills, settling)
    lines = _ledger_lines(new_bills, payers, placed["payment"], last_ids["ledger_entries"])

    new_id = lambda out: out.select("seq", "outcome", "error", F.when(F.col("outcome") == "added", F.col("id")).alias("new_id"))
    nothing = F.lit(None).cast("long").alias("new_id")
    invalid = asked.where(~valid).select("seq", F.lit("invalid").alias("outcome"), "error", nothing)
    outcomes = [new_id(customer_out), new_id(expense_out), invalid, payment_outcomes.select("*", nothing)]
    outcomes.append(edits.select("seq", "outcome", "error", nothing))
    outcomes.append(reminders.select("seq", "outcome", F.lit(None).cast("string").alias("error"), nothing))
    outcomes.append(creates_out.join(born.select(F.col("born").alias("seq"), F.col("id").alias("new_id")), "seq", "left"))
    report = reduce(DataFrame.unionByName, outcomes).join(order, "seq").select(
        "log", F.col("log_seq").alias("seq"), "outcome", "error", "new_id"
    )
    return AppliedLogs(report, new_customers, new_bills, new_expenses, lines)


def _payers(customers: DataFrame, requests: DataFrame, outcomes: DataFrame, bills: DataFrame, settling: DataFrame) -> DataFrame:
    """Per settled bill its payer's name at that moment: seq, bill_id, requested_at, payment_method and payer."""
    payments = settling.select("bill_id", "_paid.seq", "_paid.requested_at", "_paid.payment_method").join(
        bills.select(F.col("id").alias("bill_id"), "customer_id"), "bill_id"
    )
    billed = payments.where("customer_id is not null")
    name = F.struct("name").alias("_name")
    stored = customers.select(F.col("id").alias("customer_id"), F.lit(_BEFORE).cast("long").alias("seq"), name)
    renamed = outcomes.where(F.col("outcome").isin("added", "updated", "deleted")).select("seq", "outcome", F.col("id").alias("customer_id")).join(
        requests.select("seq", "name"), "seq"
    ).withColumn("name", F.when(F.col("outcome") != "deleted", F.col("name"))).select("customer_id", "seq", name)
    names = stored.unionByName(renamed).join(billed.select("customer_id").distinct(), "customer_id", "left_semi")
    asked = names.withColumn("bill_id", F.lit(None).cast("long")).unionByName(
        billed.select("customer_id", "seq", F.lit(None).cast(names.schema["_name"].dataType).alias("_name"), "bill_id")
    )
    known = with_latest_before(asked, ["customer_id"], "seq", "_name", "_payer").where("bill_id is not null")
    return payments.join(known.select("bill_id", F.col("_payer.name").alias("payer")), "bill_id", "left")


def _ledger_lines(bills: DataFrame, payers: DataFrame, payments: DataFrame, base: Column | int) -> DataFrame:
    """New ledger lines of settled bills and posted income, with ids in the order of their requests."""
    # A settled bill's amount doesn't change any more, so the new table has the amount it was settled with.
    settled = payers.join(bills.select(F.col("id").alias("bill_id"), "amount"), "bill_id").select(
        "seq", "bill_id", "amount", "requested_at", "payment_method", F.coalesce("payer", F.lit(V.UNKNOWN_PAYER)).alias("customer")
    )
    posted = payments.where(exactly("kind", "post")).select(
        "seq", "bill_id", parse_money("amount").alias("amount"), "requested_at", "payment_method", "customer"
    )
    note = F.concat(F.lit(V.NOTE_PREFIX), F.coalesce(F.col("bill_id").cast("string"), F.lit("None")), F.lit(V.NOTE_SUFFIX))
    values = {"type": F.lit(V.LEDGER_TYPE), "category": F.lit(V.LEDGER_CATEGORY), "note": note}
    values |= dict.fromkeys(("date", "payment_date", "created_at"), F.col("requested_at"))
    numbered = assign_ids(settled.unionByName(posted), "seq", base)
    return numbered.select(*[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in LEDGER])
