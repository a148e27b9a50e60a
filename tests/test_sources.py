"""Conforming older layouts, snapshots and exports."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from subledger import schemas
from subledger.plans import jobs
from subledger.sources import exports, vintages
from subledger.sources.tables import load_billing_tables, read_table


def test_missing_table_reads_empty(spark, work):
    df = read_table(spark, work, "bills")
    assert df.count() == 0 and df.schema == schemas.BILLS
    counts = {r[0]: r[1] for r in load_billing_tables(spark, work, register=False).collect()}
    assert counts == {n: 0 for n in schemas.CORE_TABLES}


def test_conform_older_shapes(spark):
    # Customers from before the status column existed get ACTIVE; an existing NULL stays NULL.
    old = spark.createDataFrame([(1, "A", "9000000001")], "id bigint, name string, phone string")
    conformed = vintages.conform_schema(old, schemas.CUSTOMERS, vintages.ADDED_DEFAULTS["customers"])
    assert conformed.collect()[0]["status"] == "ACTIVE"
    assert [(f.name, f.dataType) for f in conformed.schema] == [(f.name, f.dataType) for f in schemas.CUSTOMERS]
    with_null = spark.createDataFrame([(1, "A", "9000000001", None)], "id bigint, name string, phone string, status string")
    assert vintages.conform_schema(with_null, schemas.CUSTOMERS, vintages.ADDED_DEFAULTS["customers"]).collect()[0]["status"] is None

    # Bills with amounts and dates as text and no later columns.
    bills = spark.createDataFrame(
        [(1, 5, "500.0", "2024-3-5", "PAID"), (2, 5, "abc", "soon", "UNPAID"), (3, None, " ", "", None)],
        "id bigint, customer_id bigint, amount string, due_date string, status string",
    )
    out = {r["id"]: r for r in vintages.conform_schema(bills, schemas.BILLS, vintages.ADDED_DEFAULTS["bills"]).collect()}
    assert out[1]["amount"] == Decimal("500.00") and out[1]["due_date"] == dt.date(2024, 3, 5)
    assert out[2]["amount"] is None and out[2]["due_date"] is None
    assert out[1]["tax"] == Decimal("0") and out[1]["reminder_count"] == 0 and out[1]["bill_month"] is None

    # The oldest ledger shape: id, type, category, amount, note, date.
    ledger = spark.createDataFrame(
        [(1, "INCOME", "Bill Payment", Decimal("5.00"), "x", dt.datetime(2024, 1, 1))],
        "id bigint, type string, category string, amount decimal(18,2), note string, date timestamp_ntz",
    )
    conformed = vintages.conform_schema(ledger, schemas.LEDGER)
    assert [(f.name, f.dataType) for f in conformed.schema] == [(f.name, f.dataType) for f in schemas.LEDGER]
    assert conformed.collect()[0]["bill_id"] is None


def test_rejected_fields_are_reported(spark):
    current = spark.createDataFrame([], schemas.BILLS)
    legacy = spark.createDataFrame(
        [(1, 1, "abc", "2024-01-01", "PAID"), (2, 1, "10", "2026-02-30", "PAID"),
         (3, 1, "1,000", "soon", None), (4, 1, "", None, None), (5, 1, " 7 ", " 2024-01-01", None)],
        schemas.LEGACY_BILLS,
    )
    got = {r["id"]: r["rejected"] for r in vintages.conform_bill_vintages(current, legacy).collect()}
    assert got == {1: "amount", 2: "due_date", 3: "amount,due_date", 4: None, 5: "due_date"}


def test_export_round_trip_and_empty_ledger(spark, sf0001, work):
    ledger, bills = read_table(spark, sf0001, "ledger_entries"), read_table(spark, sf0001, "bills")
    back = exports.export_transactions(spark, ledger, bills, os.path.join(work, "tx"))
    expected = exports.transactions_with_receipts(ledger, bills)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    with open(next(p for p in (os.path.join(work, "tx", f) for f in os.listdir(os.path.join(work, "tx"))) if p.endswith(".csv"))) as fh:
        assert fh.readline().startswith("id,type,category,amount,note,date,bill_id")
    empty = exports.export_transactions(spark, ledger.limit(0), bills, os.path.join(work, "none"))
    assert empty.count() == 0 and not os.path.exists(os.path.join(work, "none"))


def test_monthly_report_reads_back(spark, sf001, work):
    customers, bills, expenses = (read_table(spark, sf001, n) for n in ("customers", "bills", "expenses"))
    out = {r[0]: r for r in exports.export_monthly_report(spark, customers, bills, expenses, "2026-12", work).collect()}
    assert out["summary"][1] == 7 and out["summary"][2] is None
    income = spark.read.parquet(os.path.join(work, "2026-12", "income"))
    assert income.where("is_total").count() == 1
    assert out["income"][1] == income.count() - 1


def test_jobs_on_a_fresh_installation(spark, work):
    # No table exists yet: every job still runs, figures are zero and changes publish empty tables.
    empty = os.path.join(work, "nothing-here")
    kpis = jobs.dashboard_kpis(spark, empty).collect()
    assert [tuple(r) for r in kpis] == [(0, 0, 0, Decimal("0.00"), Decimal("0.00"))]
    assert jobs.monthly_profit_trend(spark, empty).count() == 0
    assert [r[1] for r in jobs.month_profit(spark, empty).collect()] == [Decimal("0.00")]
    assert [r[2] for r in jobs.month_summary(spark, empty).collect()] == [Decimal("0.00")] * 7
    assert jobs.arpu_trend(spark, empty).count() == 0
    assert jobs.billing_run(spark, empty, work=work).count() == 0
    assert jobs.settle_bills(spark, empty, work=work).count() == 0
    assert jobs.customer_maintenance(spark, empty, work=work).count() == 0
    assert jobs.export_transactions(spark, empty, work=work).count() == 0
