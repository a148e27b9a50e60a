"""Properties of the table changes on the stored sample tables."""

import os

import pytest
from pyspark.sql import functions as F

from subledger.functions.ids import assign_ids
from subledger.operators import billing, receivables
from subledger.sources.tables import read_table

AS_OF = "2026-12-20 10:00:00"


@pytest.fixture(scope="module")
def tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return {n: read_table(spark, root, n) for n in ("customers", "bills", "ledger_entries", "payment_requests", "bill_requests")}


def paid_rows(bills):
    return sorted(map(tuple, bills.where(F.col("status") == "PAID").collect()), key=str)


def test_paid_bills_never_change(tables):
    bills = tables["bills"]
    _, after_run = billing.billing_run(tables["customers"], bills, AS_OF)
    _, after_requests = billing.bill_maintenance(bills, tables["bill_requests"], AS_OF)
    before = paid_rows(bills)
    assert paid_rows(after_run) == before
    assert paid_rows(after_requests) == before


def test_ledger_growth_equals_amount_settled(tables):
    outcomes, new_bills, posted = billing.settle_bills(
        tables["bills"], tables["customers"], tables["payment_requests"], tables["ledger_entries"], AS_OF
    )
    settled = outcomes.where(F.col("outcome") == "settled").select(F.col("bill_id").alias("id"))
    billed = tables["bills"].join(settled, "id", "left_semi").agg(F.sum("amount")).first()[0]
    assert posted.agg(F.sum("amount")).first()[0] == billed
    assert posted.count() == settled.count()
    assert posted.select("id").distinct().count() == posted.count()
    top = tables["ledger_entries"].agg(F.max("id")).first()[0]
    assert posted.agg(F.min("id")).first()[0] == top + 1


def test_ids_do_not_depend_on_partitioning(spark):
    rows = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("seq"))
    expected = None
    for parts in (1, 3, 16):
        numbered = assign_ids(rows.repartition(parts), "seq", 100, "new_id")
        got = sorted(numbered.select("seq", "new_id").collect())
        assert [r[1] for r in got] == list(range(101, 5101))
        expected = expected or got
        assert got == expected


def test_ids_with_clustered_keys(spark):
    # Keys bunched at both ends of a wide range still get consecutive ids in key order.
    keys = list(range(0, 50)) + list(range(10**12, 10**12 + 50))
    df = spark.createDataFrame([(k,) for k in keys], "seq bigint")
    got = sorted(assign_ids(df, "seq", 0, "new_id").collect())
    assert [r[1] for r in got] == list(range(1, 101))


def test_backfill_leaves_no_missing_postings(tables):
    bills, customers, ledger = tables["bills"], tables["customers"], tables["ledger_entries"]
    missing_before = receivables.bill_ledger_reconciliation(bills, ledger).where(F.col("issue") == "missing_posting")
    lines = billing.ledger_backfill(bills, customers, ledger, AS_OF)
    assert lines.count() == missing_before.count() > 0
    after = receivables.bill_ledger_reconciliation(bills, ledger.unionByName(lines))
    assert after.where(F.col("issue") == "missing_posting").count() == 0
    top = ledger.agg(F.max("id")).first()[0]
    assert sorted(r[0] for r in lines.select("id").collect()) == list(range(top + 1, top + 1 + lines.count()))
