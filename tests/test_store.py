"""TableStore: versions become visible only when published, and a change rewrites only the parts it needs."""

import os

from pyspark.sql import functions as F

from stored_rows import assert_same_rows
from subledger.plans import jobs
from subledger.plans.store import TableStore
from subledger.sources.tables import read_table


def test_unpublished_output_is_invisible(spark, sf0001, work):
    store = TableStore.adopt(spark, os.path.join(work, "store"), sf0001)
    before = store.read("bills").count()
    store.stage("bills", store.read("bills").limit(3))
    assert TableStore(spark, store.root).read("bills").count() == before


def test_append_segments_and_high_water(spark, sf0001, work):
    store = TableStore.adopt(spark, os.path.join(work, "store"), sf0001)
    ledger = store.read("ledger_entries")
    extra = store.stage("ledger_entries", ledger.limit(2))
    store.publish(append={"ledger_entries": extra}, high_water={"ledger_entries": 10**9})
    again = TableStore(spark, store.root)
    assert again.read("ledger_entries").count() == ledger.count() + 2
    assert again.high_water("ledger_entries") == 10**9


def folders(store, name):
    return set(TableStore(store.spark, store.root).published()[1][name][0])


def test_changes_rewrite_only_the_parts_they_name(spark, sf001, work):
    store = TableStore.adopt(spark, os.path.join(work, "store"), sf001)
    bills = read_table(spark, sf001, "bills")
    jobs.run_billing(store, "2026-12-20 10:00:00")  # parts the adopted table
    first = folders(store, "bills")
    months = bills.where("bill_month is not null").select("bill_month").distinct().count()
    assert len(first) == months + 1
    jobs.run_billing(store, "2026-12-21 10:00:00")
    second = folders(store, "bills")
    assert [f.rsplit("/", 1)[1] for f in first - second] == ["part=month-2026-12"] == [f.rsplit("/", 1)[1] for f in second - first]

    whole = TableStore.adopt(spark, os.path.join(work, "whole"), sf001)
    jobs.run_billing(whole, "2026-12-21 10:00:00")
    drop = lambda s: TableStore(spark, s.root).read("bills").drop("created_at").collect()
    assert_same_rows(drop(store), drop(whole))

    jobs.customer_maintenance(spark, sf001, store=store)
    rows, others = store.split("customers", keys=spark.createDataFrame([(10**12,)], "id long"))
    assert rows.isEmpty() and set(others) == folders(store, "customers")


def test_jobs_share_one_store(spark, sf0001, work):
    root = os.path.join(work, "books")
    store = TableStore.adopt(spark, root, sf0001)
    ledger_before = store.read("ledger_entries").count()
    run = jobs.billing_run(spark, sf0001, store=store)
    inserted = run.where("outcome = 'inserted'").count()
    settled = jobs.settle_bills(spark, sf0001, store=store).where("outcome = 'settled'").count()
    posted = jobs.post_income(spark, sf0001, store=store).count()

    books = TableStore(spark, root)
    bills, ledger = books.read("bills"), books.read("ledger_entries")
    assert bills.count() == read_table(spark, sf0001, "bills").count() + inserted
    assert bills.select("id").distinct().count() == bills.count()
    assert ledger.count() == ledger_before + settled + posted
    new_ids = ledger.where(F.col("created_at") == F.lit("2026-12-20 10:00:00").cast("timestamp_ntz")).select("id")
    assert new_ids.distinct().count() == settled + posted
    again = jobs.billing_run(spark, sf0001, store=books)
    assert again.where("outcome = 'inserted'").count() == 0


def test_billing_run_reports_counts(spark, sf0001, work):
    store = TableStore.adopt(spark, os.path.join(work, "store"), sf0001)
    outcomes = jobs.run_billing(store, "2026-12-20 10:00:00")
    counts = {r[0]: r[1] for r in TableStore(spark, store.root).read_report("billing_counts").collect()}
    expected = {r[0]: r[1] for r in outcomes.groupBy("outcome").count().collect()}
    assert counts == expected and sum(counts.values()) == outcomes.count()
