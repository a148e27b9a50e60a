"""Streaming jobs end where the batch jobs end, whatever the batches, their order and restarts.

Feeds are built by the test: a table's rows are cut into several files, some
rows are delivered twice, and the files arrive in two rounds; the stream is
stopped after the first round and resumed from its checkpoint for the second.
"""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stored_rows import assert_same_rows
from subledger import schemas
from subledger.operators import billing, metrics, outreach
from subledger.plans.store import TableStore
from subledger.sources.tables import read_table
from subledger.streaming import feeds

AS_OF = "2026-12-20 10:00:00"


def split_feed(df, folder, parts=4, repeat_fraction=0.2):
    """Writes `df` as `parts` files in a random order, with a share of rows delivered again."""
    again = df.sample(fraction=repeat_fraction, seed=7)
    rows = df.unionByName(again).withColumn("_part", (F.rand(11) * parts).cast("int"))
    for p in range(parts):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return [os.path.join(folder, f"part{p}") for p in range(parts)]


def rounds(spark, parts, feed_dir, start):
    """Delivers the first half of the parts, runs the stream, then the rest, and runs it again."""
    os.makedirs(feed_dir, exist_ok=True)
    half = len(parts) // 2
    for group in (parts[:half], parts[half:]):
        for p in group:
            df = spark.read.parquet(p)
            df.write.mode("errorifexists").parquet(os.path.join(feed_dir, os.path.basename(p)))
        start(f"{feed_dir}/*").awaitTermination()


def test_ledger_ingest_and_monthly_income(spark, sf0001, work):
    ledger = read_table(spark, sf0001, "ledger_entries")
    parts = split_feed(ledger, os.path.join(work, "parts"))
    feed_dir = os.path.join(work, "feed")
    rounds(spark, parts, feed_dir, lambda src: feeds.start_ledger_ingest(
        spark, src, f"{work}/ledger", f"{work}/cp1", max_files_per_trigger=1))
    ingested = spark.read.parquet(f"{work}/ledger")
    assert_same_rows(ingested.collect(), ledger.dropDuplicates(["id"]).collect())

    feed2 = os.path.join(work, "feed2")
    rounds(spark, parts, feed2, lambda src: feeds.start_monthly_income(
        spark, src, f"{work}/income", f"{work}/cp2", max_files_per_trigger=1))
    expected = metrics.income_by_month(ledger)
    assert_same_rows(feeds.latest_batch(spark, f"{work}/income").collect(), expected.collect())


def test_monthly_income_keeps_its_state_spread_over_tasks(spark, sf0001, work):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    query = feeds.start_monthly_income(spark, f"{sf0001}/ledger_entries.parque[t]", f"{work}/income", f"{work}/cp")
    query.awaitTermination()
    jobs = set(tracker.getJobIdsForGroup(str(query.runId))) | set(tracker.getJobIdsForGroup(None)) - before
    tasks = [tracker.getStageInfo(s).numTasks for j in jobs for s in tracker.getJobInfo(j).stageIds]
    # Known entries and monthly sums are two states, each with a task for every partition.
    assert tasks.count(int(spark.conf.get("spark.sql.shuffle.partitions"))) == 2


def test_reminder_tracking(spark, sf0001, work):
    bills = read_table(spark, sf0001, "bills")
    reminders = read_table(spark, sf0001, "reminder_requests")
    parts = split_feed(reminders, os.path.join(work, "parts"), repeat_fraction=0.0)
    store = TableStore(spark, f"{work}/store")
    rounds(spark, parts, os.path.join(work, "feed"), lambda src: feeds.start_reminder_tracking(
        spark, src, bills, store, f"{work}/cp", max_files_per_trigger=1))
    expected = outreach.track_reminders(bills, reminders)
    assert_same_rows(feeds.tracked_reminders(TableStore(spark, store.root)).collect(), expected.collect())


def test_settlement_stream_equals_batch(spark, sf0001, work):
    requests = read_table(spark, sf0001, "payment_requests")
    parts = split_feed(requests, os.path.join(work, "parts"), repeat_fraction=0.0)
    root = f"{work}/the store"  # a path with a space
    store = TableStore.adopt(spark, root, sf0001)
    first_ids = {}

    def start(source):
        for r in TableStore(spark, root).read("stream_postings", schemas.LEDGER).collect():
            first_ids.setdefault(r["bill_id"], r["id"])
        return feeds.start_settlement(spark, source, store, AS_OF, f"{work}/cp", max_files_per_trigger=1)

    rounds(spark, parts, os.path.join(work, "feed"), start)
    bills, customers, ledger = (read_table(spark, sf0001, n) for n in ("bills", "customers", "ledger_entries"))
    outcomes, new_bills, posted = billing.settle_bills(bills, customers, requests, ledger, AS_OF)
    final = TableStore(spark, root)
    assert_same_rows(final.read_report("settlement_outcomes").collect(), outcomes.collect())
    assert_same_rows(final.read("bills").collect(), new_bills.collect())
    lines = final.read("ledger_entries")
    assert_same_rows(lines.drop("id").collect(), ledger.unionByName(posted).drop("id").collect())
    new = final.read("stream_postings", schemas.LEDGER).collect()
    assert len({r["id"] for r in new}) == len(new) and lines.join(ledger, "id", "left_anti").count() == len(new)
    assert first_ids and first_ids.items() <= {r["bill_id"]: r["id"] for r in new}.items()


def test_settlement_stream_runs_a_stopped_batch_again_and_needs_no_ledger(spark, sf0001, work):
    source = os.path.join(work, "tables")
    for name in ("bills", "customers"):
        os.makedirs(source, exist_ok=True)
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), os.path.join(source, f"{name}.parquet"))
    store = TableStore.adopt(spark, f"{work}/store", source)
    publish, stops = store.publish, []

    def stopped_once(**tables):
        if "append" in tables and not stops:
            stops.append(True)
            raise RuntimeError("stopped before publishing")
        return publish(**tables)

    store.publish = stopped_once
    start = lambda: feeds.start_settlement(
        spark, os.path.join(sf0001, "payment_requests.parque[t]"), store, AS_OF, f"{work}/cp")
    with pytest.raises(StreamingQueryException):
        start().awaitTermination()
    start().awaitTermination()
    bills, customers, requests = (read_table(spark, sf0001, n) for n in ("bills", "customers", "payment_requests"))
    outcomes, _, posted = billing.settle_bills(bills, customers, requests, spark.createDataFrame([], schemas.LEDGER), AS_OF)
    final = TableStore(spark, store.root)
    assert_same_rows(final.read_report("settlement_outcomes").collect(), outcomes.collect())
    assert_same_rows(final.read("ledger_entries").drop("id").collect(), posted.drop("id").collect())
