"""Runnable jobs: each reads the stored tables from a folder, applies operators and returns a DataFrame.

Every job takes the Spark session and the folder holding the `<table>.parquet`
datasets, plus keyword parameters with working defaults. Jobs that change
tables write new versions into a TableStore and publish them together; they
return the outcome rows read back from what was written. Pass `store=` to keep
changing one long-lived store (request batches are still read from
`tables_dir`); without it a job adopts `tables_dir` into a fresh store under
the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.ids import high_water_mark
from ..functions.text import literal, month_of, sum0, to_datetime
from ..operators import (
    accounts,
    anomalies,
    billing,
    cohorts,
    contacts,
    forecast,
    maintenance,
    metrics,
    outreach,
    privacy,
    quality,
    receivables,
    reports,
    request_logs,
    risk,
    statements,
    subscribers,
    validation,
)
from ..sources import exports, snapshots, vintages
from ..sources.tables import load_billing_tables as _load_billing_tables
from ..sources.tables import read_table, table_exists, table_path
from .store import TableStore

DEFAULT_AS_OF = "2026-12-20 10:00:00"


def _month_of(as_of) -> str:
    return dt.datetime.fromisoformat(str(as_of)).strftime("%Y-%m")


def work_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir, where jobs keep their table versions."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return base.rstrip("/")


def new_work_folder(spark: SparkSession, job: str, work: str | None = None) -> str:
    return f"{(work or work_root(spark)).rstrip('/')}/subledger/{job}-{uuid.uuid4().hex}"


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def _base(table: DataFrame, stored: int | None) -> Column:
    """Next ids start above both the table's largest id and any recorded high-water mark."""
    hw = high_water_mark(table)
    return hw if stored is None else F.greatest(hw, F.lit(stored).cast("bigint"))


# ---------------------------------------------------------------- reads and figures


def load_billing_tables(spark, tables_dir):
    return _load_billing_tables(spark, tables_dir)


def monthly_profit_trend(spark, tables_dir):
    ledger, expenses = _t(spark, tables_dir, "ledger_entries", "expenses")
    return metrics.monthly_profit_trend(ledger, expenses)


def running_profit_balance(spark, tables_dir):
    ledger, expenses = _t(spark, tables_dir, "ledger_entries", "expenses")
    return metrics.running_profit_balance(ledger, expenses)


def income_growth_month_over_month(spark, tables_dir):
    (ledger,) = _t(spark, tables_dir, "ledger_entries")
    return metrics.income_growth_month_over_month(ledger)


def day_profit(spark, tables_dir, as_of=DEFAULT_AS_OF):
    ledger, expenses = _t(spark, tables_dir, "ledger_entries", "expenses")
    return metrics.day_profit(ledger, expenses, as_of)


def month_profit(spark, tables_dir, month=None):
    ledger, expenses = _t(spark, tables_dir, "ledger_entries", "expenses")
    return metrics.month_profit(ledger, expenses, month or _month_of(DEFAULT_AS_OF))


def month_arpu(spark, tables_dir, as_of=DEFAULT_AS_OF):
    ledger, customers = _t(spark, tables_dir, "ledger_entries", "customers")
    return metrics.month_arpu(ledger, customers, as_of)


def arpu_trend(spark, tables_dir):
    ledger, customers = _t(spark, tables_dir, "ledger_entries", "customers")
    return metrics.arpu_trend(ledger, customers)


def dashboard_kpis(spark, tables_dir, as_of=DEFAULT_AS_OF):
    customers, bills, ledger = _t(spark, tables_dir, "customers", "bills", "ledger_entries")
    return metrics.dashboard_kpis(customers, bills, ledger, as_of)


def paid_revenue_by_bill_month(spark, tables_dir):
    bills, customers = _t(spark, tables_dir, "bills", "customers")
    return metrics.paid_revenue_by_bill_month(bills, customers)


def collection_rate_by_month(spark, tables_dir):
    (bills,) = _t(spark, tables_dir, "bills")
    return metrics.collection_rate_by_month(bills)


def days_to_pay_by_month(spark, tables_dir):
    (bills,) = _t(spark, tables_dir, "bills")
    return metrics.days_to_pay_by_month(bills)


def expenses_by_category(spark, tables_dir):
    (expenses,) = _t(spark, tables_dir, "expenses")
    return metrics.expenses_by_category(expenses)


def expense_trend_by_category(spark, tables_dir):
    (expenses,) = _t(spark, tables_dir, "expenses")
    return metrics.expense_trend_by_category(expenses)


def payments_by_method(spark, tables_dir, start=None, end=None):
    (ledger,) = _t(spark, tables_dir, "ledger_entries")
    return metrics.payments_by_method(ledger, start, end)


def cash_flow_by_method_month(spark, tables_dir):
    ledger, expenses = _t(spark, tables_dir, "ledger_entries", "expenses")
    return metrics.cash_flow_by_method_month(ledger, expenses)


def late_postings_by_month(spark, tables_dir):
    ledger, expenses = _t(spark, tables_dir, "ledger_entries", "expenses")
    return metrics.late_postings_by_month(ledger, expenses)


def income_by_plan_month(spark, tables_dir):
    ledger, bills, customers = _t(spark, tables_dir, "ledger_entries", "bills", "customers")
    return metrics.income_by_plan_month(ledger, bills, customers)


def approx_distinct_payers_by_month(spark, tables_dir):
    (ledger,) = _t(spark, tables_dir, "ledger_entries")
    return metrics.approx_distinct_payers_by_month(ledger)


def approx_bill_amount_quantiles(spark, tables_dir):
    (bills,) = _t(spark, tables_dir, "bills")
    return metrics.approx_bill_amount_quantiles(bills)


def customer_status_counts(spark, tables_dir):
    (customers,) = _t(spark, tables_dir, "customers")
    return metrics.customer_status_counts(customers)


def distinct_statuses(spark, tables_dir):
    (customers,) = _t(spark, tables_dir, "customers")
    return metrics.distinct_statuses(customers)


def plan_mix_by_status(spark, tables_dir):
    (customers,) = _t(spark, tables_dir, "customers")
    return metrics.plan_mix_by_status(customers)


def month_summary(spark, tables_dir, month=None):
    customers, bills, expenses = _t(spark, tables_dir, "customers", "bills", "expenses")
    return reports.month_summary(customers, bills, expenses, month or _month_of(DEFAULT_AS_OF))


def bill_register(spark, tables_dir):
    bills, customers = _t(spark, tables_dir, "bills", "customers")
    return receivables.bill_register(bills, customers)


def bill_due_tags(spark, tables_dir, as_of=DEFAULT_AS_OF):
    bills, customers = _t(spark, tables_dir, "bills", "customers")
    return receivables.bill_due_tags(bills, customers, as_of)


def bill_lookup(spark, tables_dir):
    bills, requests = _t(spark, tables_dir, "bills", "payment_requests")
    return receivables.bill_lookup(bills, requests)


def bill_search(spark, tables_dir, status_filter="UNPAID", q="7"):
    bills, customers = _t(spark, tables_dir, "bills", "customers")
    return receivables.bill_search(bills, customers, status_filter, q)


def orphan_bills(spark, tables_dir):
    bills, customers = _t(spark, tables_dir, "bills", "customers")
    return receivables.orphan_bills(bills, customers)


def duplicate_bill_months(spark, tables_dir):
    (bills,) = _t(spark, tables_dir, "bills")
    return receivables.duplicate_bill_months(bills)


def receipt_number_conflicts(spark, tables_dir):
    (bills,) = _t(spark, tables_dir, "bills")
    return receivables.receipt_number_conflicts(bills)


def receivables_aging(spark, tables_dir, as_of=DEFAULT_AS_OF):
    (bills,) = _t(spark, tables_dir, "bills")
    return receivables.receivables_aging(bills, as_of)


def customer_balance_statement(spark, tables_dir):
    customers, bills = _t(spark, tables_dir, "customers", "bills")
    return receivables.customer_balance_statement(customers, bills)


def lapsed_customers_with_dues(spark, tables_dir):
    customers, bills = _t(spark, tables_dir, "customers", "bills")
    return receivables.lapsed_customers_with_dues(customers, bills)


def suspension_candidates(spark, tables_dir, as_of=DEFAULT_AS_OF, min_overdue=2):
    customers, bills = _t(spark, tables_dir, "customers", "bills")
    return receivables.suspension_candidates(customers, bills, as_of, min_overdue)


def top_paying_customers(spark, tables_dir, k=100):
    bills, customers = _t(spark, tables_dir, "bills", "customers")
    return receivables.top_paying_customers(bills, customers, k)


def bill_ledger_reconciliation(spark, tables_dir):
    bills, ledger = _t(spark, tables_dir, "bills", "ledger_entries")
    return receivables.bill_ledger_reconciliation(bills, ledger)


def data_quality_report(spark, tables_dir):
    customers, bills, ledger, expenses = _t(spark, tables_dir, "customers", "bills", "ledger_entries", "expenses")
    return quality.data_quality_report(customers, bills, ledger, expenses)


def customer_lookup(spark, tables_dir):
    customers, requests = _t(spark, tables_dir, "customers", "customer_requests")
    return subscribers.customer_lookup(customers, requests)


def customer_search(spark, tables_dir, q="ka"):
    (customers,) = _t(spark, tables_dir, "customers")
    return subscribers.customer_search(customers, q)


def customer_directory(spark, tables_dir):
    (customers,) = _t(spark, tables_dir, "customers")
    return subscribers.customer_directory(customers)


def duplicate_phones(spark, tables_dir):
    customers, requests = _t(spark, tables_dir, "customers", "customer_requests")
    return subscribers.duplicate_phones(customers, requests)


def validate_customers_strict(spark, tables_dir, work=None):
    """Writes failing add/update requests with their message to a quarantine dataset; returns every verdict."""
    (requests,) = _t(spark, tables_dir, "customer_requests")
    out = new_work_folder(spark, "customer_quarantine", work)
    validation.quarantine_customers_strict(requests).write.mode("errorifexists").parquet(out)
    return validation.validate_customers_strict(requests)


def validate_customers(spark, tables_dir):
    (requests,) = _t(spark, tables_dir, "customer_requests")
    return validation.validate_customers(requests)


def validate_bill_requests(spark, tables_dir):
    (requests,) = _t(spark, tables_dir, "bill_requests")
    return validation.validate_bill_requests(requests)


def validate_expense_requests(spark, tables_dir):
    (requests,) = _t(spark, tables_dir, "expense_requests")
    return validation.validate_expense_requests(requests)


def validate_payments(spark, tables_dir):
    requests, bills = _t(spark, tables_dir, "payment_requests", "bills")
    return validation.validate_payments(requests, bills)


def billable_customers(spark, tables_dir):
    (customers,) = _t(spark, tables_dir, "customers")
    return subscribers.billable_customers(customers)


def month_income_detail(spark, tables_dir, month=None):
    bills, customers = _t(spark, tables_dir, "bills", "customers")
    return reports.detail_with_total(reports.month_income_detail(bills, customers, month or _month_of(DEFAULT_AS_OF)))


def month_expense_detail(spark, tables_dir, month=None):
    (expenses,) = _t(spark, tables_dir, "expenses")
    return reports.detail_with_total(reports.month_expense_detail(expenses, month or _month_of(DEFAULT_AS_OF)))


def reminder_schedule(spark, tables_dir, as_of=DEFAULT_AS_OF, min_gap_days=3):
    (bills,) = _t(spark, tables_dir, "bills")
    return receivables.reminder_schedule(bills, as_of, min_gap_days)


def expense_register(spark, tables_dir):
    (expenses,) = _t(spark, tables_dir, "expenses")
    return expenses.select(
        "id", "category", "description", "amount", "payment_method", "expense_date"
    ).orderBy(F.desc_nulls_last("expense_date"), F.asc("id"))


def normalize_phones(spark, tables_dir, prefix_rule="digits10"):
    (customers,) = _t(spark, tables_dir, "customers")
    return outreach.normalize_phones(customers, prefix_rule)


def payment_links(spark, tables_dir, payee_id=outreach.DEFAULT_PAYEE_ID, payee_name=outreach.DEFAULT_BRAND):
    (bills,) = _t(spark, tables_dir, "bills")
    return outreach.payment_links(bills, payee_id, payee_name)


def shared_contact_groups(spark, tables_dir):
    (customers,) = _t(spark, tables_dir, "customers")
    return contacts.shared_contact_groups(customers)


def customer_merge_candidates(spark, tables_dir):
    (customers,) = _t(spark, tables_dir, "customers")
    return contacts.customer_merge_candidates(customers)


def recurring_revenue_movements(spark, tables_dir):
    (bills,) = _t(spark, tables_dir, "bills")
    return cohorts.recurring_revenue_movements(bills)


def customer_retention_by_cohort(spark, tables_dir):
    (bills,) = _t(spark, tables_dir, "bills")
    return cohorts.customer_retention_by_cohort(bills)


def customer_account_statements(spark, tables_dir, work=None):
    """Writes the statements of all customers to a new folder and returns what was written."""
    customers, bills = _t(spark, tables_dir, "customers", "bills")
    path = new_work_folder(spark, "account_statements", work)
    statements.customer_account_statements(customers, bills).write.parquet(path)
    return spark.read.parquet(path)


def late_payment_risk(spark, tables_dir, as_of=DEFAULT_AS_OF):
    bills, customers, ledger = _t(spark, tables_dir, "bills", "customers", "ledger_entries")
    return risk.late_payment_risk(risk.with_posted_dates(bills, ledger), customers, as_of)


def churn_risk(spark, tables_dir, as_of=DEFAULT_AS_OF):
    customers, bills, ledger = _t(spark, tables_dir, "customers", "bills", "ledger_entries")
    return risk.churn_risk(customers, bills, ledger, as_of)


def unusual_postings(spark, tables_dir):
    ledger, expenses, bills = _t(spark, tables_dir, "ledger_entries", "expenses", "bills")
    return anomalies.unusual_postings(ledger, expenses, bills)


def track_reminders(spark, tables_dir, work=None, store: TableStore | None = None):
    """Applies reminder requests to bills, publishes the new bills table and returns the tracked bills."""
    store = store or TableStore.adopt(spark, new_work_folder(spark, "track_reminders", work), tables_dir)
    (requests,) = _t(spark, tables_dir, "reminder_requests")
    rows, untouched = store.split("bills", keys=requests.select("bill_id"))
    tracked = outreach.track_reminders(rows, requests)
    path = store.stage("reminders_tracked", tracked)
    new_rows = store.stage_parts("bills", outreach.apply_reminders(rows, spark.read.parquet(path)))
    store.publish(replace={"bills": untouched + new_rows, "reminders_tracked": path})
    return store.read_report("reminders_tracked")


def income_forecast(spark, tables_dir, as_of=DEFAULT_AS_OF, horizon=forecast.HORIZON):
    ledger, bills, customers = _t(spark, tables_dir, "ledger_entries", "bills", "customers")
    return forecast.income_forecast(ledger, bills, customers, as_of, horizon)


def trial_balance(spark, tables_dir, work=None):
    """Writes the journal, a debit and a credit line per item, and returns each account's monthly balance."""
    bills, ledger, expenses = _t(spark, tables_dir, "bills", "ledger_entries", "expenses")
    out = new_work_folder(spark, "journal", work)
    accounts.journal(bills, ledger, expenses).write.mode("errorifexists").parquet(out)
    return accounts.trial_balance(spark.read.parquet(out))


def missed_billing(spark, tables_dir, as_of=DEFAULT_AS_OF):
    customers, bills = _t(spark, tables_dir, "customers", "bills")
    return cohorts.missed_billing(customers, bills, as_of)


def customer_month_history(spark, tables_dir, as_of=DEFAULT_AS_OF, work=None):
    """Writes the table of every customer's months, on which reports and models build, and returns it."""
    (bills,) = _t(spark, tables_dir, "bills")
    out = new_work_folder(spark, "customer_months", work)
    cohorts.customer_month_history(bills, as_of).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- documents and outbox


def invoice_documents(spark, tables_dir, as_of=DEFAULT_AS_OF, brand=outreach.DEFAULT_BRAND, work=None):
    """Writes one invoice document per registered bill to a documents dataset and returns it."""
    bills, customers = _t(spark, tables_dir, "bills", "customers")
    out = new_work_folder(spark, "invoice_documents", work)
    outreach.invoice_documents(bills, customers, as_of, brand).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def reminder_outbox(spark, tables_dir, as_of=DEFAULT_AS_OF, work=None, store: TableStore | None = None, **params):
    """Writes the reminder outbox, records the reminders on bills and returns the outbox."""
    store = store or TableStore.adopt(spark, new_work_folder(spark, "reminder_outbox", work), tables_dir)
    bills, customers = store.read("bills"), store.read("customers")
    outbox_path = store.stage("reminder_outbox", outreach.reminder_outbox(bills, customers, **params))
    outbox = spark.read.parquet(outbox_path)
    reminders = outreach.reminders_from_outbox(outbox, as_of)
    rows, untouched = store.split("bills", keys=reminders.select("bill_id"))
    tracked = outreach.track_reminders(rows, reminders)
    new_rows = store.stage_parts("bills", outreach.apply_reminders(rows, tracked))
    store.publish(replace={"bills": untouched + new_rows, "reminder_outbox": outbox_path})
    return store.read_report("reminder_outbox")


# ---------------------------------------------------------------- conforming, snapshots, exports


def conform_customer_vintages(spark, tables_dir, work=None):
    customers, legacy = _t(spark, tables_dir, "customers", "legacy_customers")
    out = new_work_folder(spark, "conformed_customers", work)
    vintages.conform_customer_vintages(customers, legacy).write.mode("errorifexists").parquet(out)
    return spark.read.schema(schemas.CUSTOMERS).parquet(out)


def conform_bill_vintages(spark, tables_dir, work=None):
    bills, legacy = _t(spark, tables_dir, "bills", "legacy_bills")
    out = new_work_folder(spark, "conformed_bills", work)
    vintages.conform_bill_vintages(bills, legacy).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def snapshot_tables(spark, tables_dir, as_of=DEFAULT_AS_OF, work=None):
    """Copies the tables to a folder named by as_of under `work`; a second run into the same place fails."""
    out = new_work_folder(spark, "snapshots", None) if work is None else work
    return snapshots.snapshot_tables(spark, tables_dir, out, as_of)


def export_transactions(spark, tables_dir, work=None):
    ledger, bills = _t(spark, tables_dir, "ledger_entries", "bills")
    return exports.export_transactions(spark, ledger, bills, new_work_folder(spark, "transactions_export", work))


def anonymize_books(spark, tables_dir, secret="subledger", work=None):
    """Writes copies of customers, bills and ledger without people's data and returns every replacement made.

    Pass a secret of your own for copies that leave the house: the default is public
    and protects nobody. The secret itself is never written.
    """
    out = new_work_folder(spark, "anonymized", work)
    for name in ("customers", "bills", "ledger_entries"):
        privacy.anonymized(read_table(spark, tables_dir, name), name, secret).write.parquet(table_path(out, name))
    return privacy.replacements(*_t(spark, out, "customers", "ledger_entries"))


def export_monthly_report(
    spark, tables_dir, month=None, work=None, store: TableStore | None = None, out_root: str | None = None
):
    """Writes the month's report under <out_root>/<month>/ from one published version of the tables."""
    store = store or TableStore.adopt(spark, new_work_folder(spark, "monthly_report", work), tables_dir)
    customers, bills, expenses = store.read("customers"), store.read("bills"), store.read("expenses")
    out = out_root or new_work_folder(spark, "monthly_report_out", work)
    return exports.export_monthly_report(
        spark, customers, bills, expenses, month or _month_of(DEFAULT_AS_OF), out
    )


def plan_pricing(spark, tables_dir, work=None, store: TableStore | None = None):
    """Reprices customers from the plan catalogue, publishes the new customers table, returns the pricing."""
    store = store or TableStore.adopt(spark, new_work_folder(spark, "plan_pricing", work), tables_dir)
    priced = subscribers.plan_pricing(store.read("customers"), store.read("plans"))
    path = store.stage("customers_priced", priced)
    written = spark.read.parquet(path)
    customers = store.stage("customers", written.drop("known_plan"))
    store.publish(replace={"customers": customers, "customers_priced": path})
    return store.read_report("customers_priced").select("id", "plan_name", "monthly_amount", "known_plan")


def startup_refresh(spark, tables_dir, as_of=DEFAULT_AS_OF, work=None):
    """Conforms older customers and bills, snapshots the tables, then computes the dashboard figures.

    The snapshot goes to a folder named by as_of under the work folder, so a
    second run with the same as_of and work folder fails rather than overwrite it.
    """
    root = new_work_folder(spark, "startup", None) if work is None else work.rstrip("/")
    customers, legacy_c, bills, legacy_b, ledger = _t(
        spark, tables_dir, "customers", "legacy_customers", "bills", "legacy_bills", "ledger_entries"
    )
    snapshots.snapshot_tables(spark, tables_dir, f"{root}/snapshots", as_of)
    # Only after the snapshot: write the conformed tables, then figure from what was written.
    run = new_work_folder(spark, "conformed", root)
    vintages.conform_customer_vintages(customers, legacy_c).write.mode("errorifexists").parquet(f"{run}/customers")
    vintages.conform_bill_vintages(bills, legacy_b).write.mode("errorifexists").parquet(f"{run}/bills")
    conformed_c = spark.read.schema(schemas.CUSTOMERS).parquet(f"{run}/customers")
    conformed_b = spark.read.parquet(f"{run}/bills").drop("rejected")
    return metrics.dashboard_kpis(conformed_c, conformed_b, ledger, as_of)


# ---------------------------------------------------------------- table changes


def run_billing(store: TableStore, as_of=DEFAULT_AS_OF, due_date=None) -> DataFrame:
    """One billing run from the store's published tables; publishes new bills and the outcome report.

    Only the run's month is rewritten; new bills join it. Always starting from the last
    published version means a rerun after a stop ignores anything a stopped
    attempt wrote and yields the same ids.
    """
    customers, bills = store.read("customers"), store.read("bills")
    base = _base(bills, store.high_water("bills"))
    month = _month_of(as_of)
    rows, untouched = store.split("bills", where=F.col("bill_month") == month)
    outcomes, new_rows = billing.billing_run(customers, rows, as_of, due_date, base)
    report = store.stage("billing_outcomes", outcomes)
    counts = store.stage("billing_counts", outcome_counts(store.spark.read.parquet(report)))
    staged = store.stage_parts("bills", new_rows)
    store.publish(replace={"bills": untouched + staged, "billing_outcomes": report, "billing_counts": counts})
    return store.read_report("billing_outcomes")


def billing_run(spark, tables_dir, as_of=DEFAULT_AS_OF, due_date=None, work=None, store: TableStore | None = None):
    store = store or TableStore.adopt(spark, new_work_folder(spark, "billing_run", work), tables_dir)
    return run_billing(store, as_of, due_date)


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """How many rows ended in each outcome (for a billing run: inserted, updated, locked)."""
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("count"))


def run_settlement(store: TableStore, payment_requests: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Settles a batch against the published bills and ledger and publishes both together.

    Only months holding requested bills are rewritten; new ledger lines
    go into a new segment of the append-only ledger. Starting from the last
    published version makes a restart repeat exactly the same decisions and ids.
    """
    customers, ledger = store.read("customers"), store.read("ledger_entries")
    hw = store.high_water("ledger_entries")
    requested = payment_requests.where(F.col("kind") == "settle").select(F.col("bill_id").alias("id"))
    rows, untouched = store.split("bills", keys=requested)
    outcomes, new_rows, ledger_rows = billing.settle_bills(
        rows, customers, payment_requests, ledger, as_of, _base(ledger, hw)
    )
    report = store.stage("settlement_outcomes", outcomes)
    segment = store.stage("ledger_entries", ledger_rows)
    staged = store.stage_parts("bills", new_rows)
    top = spark_max_id(store.spark, segment, ledger, hw)
    store.publish(
        replace={"bills": untouched + staged, "settlement_outcomes": report},
        append={"ledger_entries": segment},
        high_water={"ledger_entries": top},
    )
    return store.read_report("settlement_outcomes")


def spark_max_id(spark: SparkSession, segment_path: str, table: DataFrame, stored: int | None) -> int | None:
    """Largest id across a new segment, the table and a stored mark (a one-row aggregate)."""
    seg = spark.read.schema(schemas.LEDGER).parquet(segment_path).agg(F.max("id")).first()[0]
    cur = table.agg(F.max("id")).first()[0]
    values = [v for v in (seg, cur, stored) if v is not None]
    return max(values) if values else None


def settle_bills(spark, tables_dir, as_of=DEFAULT_AS_OF, work=None, store: TableStore | None = None):
    store = store or TableStore.adopt(spark, new_work_folder(spark, "settle_bills", work), tables_dir)
    (requests,) = _t(spark, tables_dir, "payment_requests")
    return run_settlement(store, requests, as_of)


def post_income(spark, tables_dir, as_of=DEFAULT_AS_OF, work=None, store: TableStore | None = None):
    """Appends post requests to the ledger as a new segment and returns the posted lines (without ids)."""
    store = store or TableStore.adopt(spark, new_work_folder(spark, "post_income", work), tables_dir)
    ledger = store.read("ledger_entries")
    (requests,) = _t(spark, tables_dir, "payment_requests")
    lines = billing.post_income(requests, as_of, ledger, _base(ledger, store.high_water("ledger_entries")))
    path = store.stage("posted_lines", lines)
    segment = store.stage("ledger_entries", spark.read.parquet(path).drop("seq"))
    store.publish(append={"ledger_entries": segment}, replace={"posted_lines": path})
    return store.read_report("posted_lines").select(
        "seq", "bill_id", "type", "category", "amount", "note", "date", "payment_date", "customer", "payment_method"
    )


def _highest_id(spark, report: str, table, stored: int | None) -> int | None:
    """The largest id ever given to a row: stored before, in the table now, or added by the reported batch."""
    added = spark.read.parquet(report).where(F.col("outcome") == "added").agg(F.max("id")).first()[0]
    return max((v for v in (added, table.agg(F.max("id")).first()[0], stored) if v is not None), default=None)


def customer_maintenance(spark, tables_dir, work=None, store: TableStore | None = None):
    store = store or TableStore.adopt(spark, new_work_folder(spark, "customer_maintenance", work), tables_dir)
    customers, bills = store.read("customers"), store.read("bills")
    (requests,) = _t(spark, tables_dir, "customer_requests")
    base = _base(customers, store.high_water("customers"))
    rows, untouched = store.split("customers", keys=requests.select("id"))
    outcomes, new_rows = maintenance.customer_maintenance(rows, requests, bills, base)
    report = store.stage("customer_outcomes", outcomes)
    staged = store.stage_parts("customers", new_rows)
    store.publish(
        replace={"customers": untouched + staged, "customer_outcomes": report},
        high_water={"customers": _highest_id(spark, report, customers, store.high_water("customers"))},
    )
    return store.read_report("customer_outcomes")


def expense_maintenance(spark, tables_dir, as_of=DEFAULT_AS_OF, work=None, store: TableStore | None = None):
    store = store or TableStore.adopt(spark, new_work_folder(spark, "expense_maintenance", work), tables_dir)
    expenses = store.read("expenses")
    (requests,) = _t(spark, tables_dir, "expense_requests")
    stored = store.high_water("expenses")
    base = _base(expenses, stored)
    rows, untouched = store.split("expenses", keys=requests.select("id"))
    outcomes, new_rows = maintenance.expense_maintenance(rows, requests, as_of, base)
    report = store.stage("expense_outcomes", outcomes)
    staged = store.stage_parts("expenses", new_rows)
    store.publish(
        replace={"expenses": untouched + staged, "expense_outcomes": report},
        high_water={"expenses": _highest_id(spark, report, expenses, stored)},
    )
    return store.read_report("expense_outcomes")


def bill_maintenance(spark, tables_dir, as_of=DEFAULT_AS_OF, work=None, store: TableStore | None = None):
    store = store or TableStore.adopt(spark, new_work_folder(spark, "bill_maintenance", work), tables_dir)
    bills = store.read("bills")
    (requests,) = _t(spark, tables_dir, "bill_requests")
    base = _base(bills, store.high_water("bills"))
    rows, untouched = store.split(
        "bills", where=F.col("bill_month") == _month_of(as_of), keys=requests.select("bill_id")
    )
    outcomes, new_rows = billing.bill_maintenance(rows, requests, as_of, base)
    report = store.stage("bill_outcomes", outcomes)
    staged = store.stage_parts("bills", new_rows)
    store.publish(replace={"bills": untouched + staged, "bill_outcomes": report})
    return store.read_report("bill_outcomes")


def ledger_backfill(spark, tables_dir, as_of=DEFAULT_AS_OF, work=None, store: TableStore | None = None):
    """Posts the missing ledger lines of paid bills as a new ledger segment and returns them."""
    store = store or TableStore.adopt(spark, new_work_folder(spark, "ledger_backfill", work), tables_dir)
    bills, customers, ledger = store.read("bills"), store.read("customers"), store.read("ledger_entries")
    hw = store.high_water("ledger_entries")
    lines = billing.ledger_backfill(bills, customers, ledger, as_of, _base(ledger, hw))
    segment = store.stage("ledger_entries", lines)
    store.publish(append={"ledger_entries": segment}, high_water={"ledger_entries": spark_max_id(spark, segment, ledger, hw)})
    return spark.read.schema(schemas.LEDGER).parquet(segment)


def _read_logs(spark: SparkSession, tables_dir: str, since=None, until=None) -> dict[str, DataFrame]:
    """The request logs by name, with the requests made after `since` and up to `until`."""
    logs = {name: read_table(spark, tables_dir, f"{name}_requests") for name in request_logs.LOGS}
    for limit, inside in ((since, F.col("requested_at").__gt__), (until, F.col("requested_at").__le__)):
        if limit is not None:
            logs = {name: log.where(inside(literal(to_datetime(limit)))) for name, log in logs.items()}
    return logs


def run_request_logs(store: TableStore, logs: dict[str, DataFrame]) -> DataFrame:
    """Applies request logs to the published books, publishes all changed tables together and returns the outcomes.

    Only bills of months that requests name, and customers and expenses of id ranges
    that they name, are rewritten. The highest ids ever given are published too, so
    later runs never give one again. The outcomes, published as `request_outcomes`,
    keep every rejected request with its reason.
    """
    tables = {name: store.read(name) for name in ("customers", "bills", "expenses", "ledger_entries")}
    last_ids = {
        name: max(table.agg(F.max("id")).first()[0] or 0, store.high_water(name) or 0) for name, table in tables.items()
    }
    created = logs["bill"].where("op = 'create'").select(month_of("requested_at")).distinct().collect()
    named = logs["bill"].select("bill_id").unionByName(logs["payment"].select("bill_id")).unionByName(logs["reminder"].select("bill_id"))
    bills, other_bills = store.split("bills", where=F.col("bill_month").isin([r[0] for r in created]), keys=named.distinct())
    customers, other_customers = store.split("customers", keys=logs["customer"].select("id"))
    expenses, other_expenses = store.split("expenses", keys=logs["expense"].select("id"))
    applied = request_logs.apply_request_logs(logs, customers, bills, expenses, last_ids, tables["customers"], tables["bills"])

    report = store.stage("request_outcomes", applied.outcomes)
    lines = store.stage("ledger_entries", applied.ledger_lines)
    given = store.spark.read.parquet(report).groupBy("log").agg(F.max("new_id").alias("id"))
    newest = {f"{r['log']}s": r["id"] for r in given.where("id is not null").collect()}
    newest["ledger_entries"] = store.spark.read.schema(schemas.LEDGER).parquet(lines).agg(F.max("id")).first()[0]
    store.publish(
        replace={
            "customers": other_customers + store.stage_parts("customers", applied.customers),
            "bills": other_bills + store.stage_parts("bills", applied.bills),
            "expenses": other_expenses + store.stage_parts("expenses", applied.expenses),
            "request_outcomes": report,
        },
        append={"ledger_entries": lines},
        high_water={name: max(last, newest.get(name) or 0) for name, last in last_ids.items()},
    )
    return store.read_report("request_outcomes")


def apply_request_logs(spark, tables_dir, since=None, until=None, work=None, store: TableStore | None = None):
    """Applies all stored requests, or those made after `since` and up to `until`, in the order they were made."""
    store = store or TableStore.adopt(spark, new_work_folder(spark, "apply_request_logs", work), tables_dir)
    return run_request_logs(store, _read_logs(spark, tables_dir, since, until))


def restore_books(store: TableStore, snapshot_dir: str, logs: dict[str, DataFrame]) -> None:
    """Replaces the books by a snapshot's tables with the requests of `logs` applied, all of them at once.

    The snapshot is only read. Without one nothing changes and the call fails.
    """
    names = ("customers", "bills", "ledger_entries", "expenses")
    if not any(table_exists(store.spark, snapshot_dir, name) for name in names):
        raise FileNotFoundError(f"no snapshot in {snapshot_dir}")
    aside = TableStore.adopt(store.spark, f"{store.root}/restored-{uuid.uuid4().hex}", snapshot_dir, names)
    run_request_logs(aside, logs)
    _, rebuilt = aside.published()
    store.publish(
        replace={name: rebuilt.get(name, ([], None))[0] for name in names}, high_water={name: aside.high_water(name) for name in names}
    )


def recover_books(spark, tables_dir, until=DEFAULT_AS_OF, work=None, store: TableStore | None = None):
    """Puts the books back to how they stood at `until` and returns rows, highest id and total of each table.

    The stored tables are copied to a snapshot first; the books are rebuilt from that
    and the requests made up to `until`. Ledger rows that share an id count once.
    """
    folder = new_work_folder(spark, "recover_books", work)
    store = store or TableStore.adopt(spark, f"{folder}/books", tables_dir)
    snapshots.snapshot_tables(spark, tables_dir, folder, until)
    restore_books(store, f"{folder}/{snapshots.snapshot_name(until)}", _read_logs(spark, tables_dir, until=until))
    figures = []
    for name, amount in (("customers", "monthly_amount"), ("bills", "amount"), ("ledger_entries", "amount"), ("expenses", "amount")):
        rows = store.read(name).select("id", amount)
        figures.append((rows.dropDuplicates(["id"]) if name == "ledger_entries" else rows).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.max("id").alias("last_id"),
            sum0(amount).cast("decimal(28,2)").alias("total"),
        ))
    return reduce(DataFrame.unionByName, figures)
