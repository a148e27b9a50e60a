"""Applying all request logs to stored books, and putting the books back to an earlier moment."""

import pytest
from pyspark.sql import functions as F

from stored_rows import assert_same_rows
from subledger import schemas
from subledger.plans import jobs
from subledger.plans.store import TableStore
from subledger.sources import exports
from subledger.sources.tables import read_table

TABLES = ("customers", "bills", "ledger_entries", "expenses")
MIDDAY = "2026-12-20 10:00:00"


def test_two_runs_and_a_recovery_end_like_one_run(spark, sf0001, work):
    whole, parts = (TableStore.adopt(spark, f"{work}/{name}", sf0001) for name in ("whole", "parts"))
    once = jobs.apply_request_logs(spark, sf0001, store=whole).collect()
    assert len(once) == sum(read_table(spark, sf0001, f"{n}_requests").count() for n in ("customer", "bill", "payment", "reminder", "expense"))
    first = jobs.apply_request_logs(spark, sf0001, until=MIDDAY, store=parts).collect()
    second = jobs.apply_request_logs(spark, sf0001, since=MIDDAY, store=parts).collect()
    assert first and second
    assert_same_rows(first + second, once)
    for name in TABLES:
        assert_same_rows(TableStore(spark, parts.root).read(name).collect(), TableStore(spark, whole.root).read(name).collect())

    figures = jobs.recover_books(spark, sf0001, MIDDAY, store=parts)
    assert [r["table_name"] for r in figures.collect()] == list(TABLES)
    assert_same_rows(jobs.apply_request_logs(spark, sf0001, since=MIDDAY, store=parts).collect(), second)
    for name in TABLES:
        assert_same_rows(parts.read(name).collect(), whole.read(name).collect())


def test_recovery_before_the_first_request_gives_the_snapshot(spark, sf0001, work):
    got = {r["table_name"]: r for r in jobs.recover_books(spark, sf0001, "2000-01-01 00:00:00", work=work).collect()}
    for name, amount in (("customers", "monthly_amount"), ("bills", "amount"), ("ledger_entries", "amount"), ("expenses", "amount")):
        rows = read_table(spark, sf0001, name).dropDuplicates(["id"])
        assert tuple(got[name])[1:] == tuple(rows.agg(F.count("id"), F.max("id"), F.sum(amount)).first())


def test_recovery_without_a_snapshot_changes_nothing(spark, sf0001, work):
    store = TableStore.adopt(spark, f"{work}/store", sf0001)
    version = store.published()
    with pytest.raises(FileNotFoundError):
        jobs.restore_books(store, f"{work}/none", {})
    assert TableStore(spark, store.root).published() == version


def test_text_like_the_null_mark_is_exported_as_text(spark, work):
    texts = [r"\N", r"\\N", "N", "", None, "\\"]
    row = lambda i, t: (i, t, None, None, t, None, None, None, None, None, None)
    ledger = spark.createDataFrame([row(i, t) for i, t in enumerate(texts)], schemas.LEDGER)
    got = exports.export_transactions(spark, ledger, spark.createDataFrame([], schemas.BILLS), f"{work}/out")
    assert {r["id"]: r["type"] for r in got.collect()} == dict(enumerate(texts))
