"""Structured Streaming jobs over the ledger, reminder and payment feeds.

Feeds are folders where new Parquet files arrive; each job reads them with the
table's fixed schema, keeps its progress and state in a checkpoint folder, and
writes results so that a stopped job resumes without losing or repeating work:

* ledger ingest drops redelivered entries with streaming de-duplication on id
  (state kept in the checkpoint) into an exactly-once file sink;
* monthly income keeps running aggregates in state and writes each
  micro-batch's complete (small) result to a folder named by the batch id (a
  replayed batch finds its folder and is skipped);
* reminder tracking emits only changed bills per batch and merges them
  copy-on-write into a table, recording the batch id with each publish;
* settlement logs each batch of requests the same way, then decides again all
  logged requests for the bills that the batch names, so a request arriving late
  still gets the outcome it would have had in seq order, and publishes bills,
  ledger and outcomes together through a TableStore.

No watermark is used: entries may arrive arbitrarily late and must still count,
so de-duplication and aggregation state is kept for every key. With large key
counts use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions.text import month_of, parse_ymd, sum0
from ..operators import billing
from ..plans.store import TableStore
from ..sources.tables import read_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def feed(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over a feed folder of `name` Parquet files.

    Streams keep one state entry per ledger id, so the session's state store is set
    to RocksDB, which holds them on disk rather than in executor memory.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _write_once(df: DataFrame, folder: str) -> None:
    """Writes a micro-batch result unless an earlier attempt of the same batch already committed it.

    An attempt that stopped before its commit leaves a folder without data files,
    which this one fills.
    """
    earlier = read_path(df.sparkSession, folder, df.schema)
    if earlier is None or not earlier.inputFiles():
        df.write.mode("append").parquet(folder)


def latest_batch(spark: SparkSession, target: str) -> DataFrame:
    """The result written by the newest micro-batch under `target`."""
    all_batches = spark.read.parquet(target)
    newest = all_batches.agg(F.max("batch")).scalar()
    return all_batches.where(F.col("batch") == newest).drop("batch")


# ---------------------------------------------------------------- ledger ingest


def start_ledger_ingest(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Appends each new ledger entry once (by id) to the Parquet table at `target`."""
    entries = feed(spark, source, "ledger_entries", max_files_per_trigger).dropDuplicates(["id"])
    writer = entries.writeStream.format("parquet").option("path", target).outputMode("append")
    return _start(writer, checkpoint, available_now)


# ---------------------------------------------------------------- monthly income


def monthly_income_aggregate(entries: DataFrame) -> DataFrame:
    """month, income, entries over distinct entry ids (works on streaming and static frames)."""
    return (
        entries.dropDuplicates(["id"])
        .where(F.col("payment_date").isNotNull())
        .groupBy(month_of("payment_date").alias("month"))
        .agg(sum0("amount").cast("decimal(28,2)").alias("income"), F.count(F.lit(1)).alias("entries"))
    )


def start_monthly_income(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keeps per-month income current as ledger files arrive; each batch writes the full table."""
    agg = monthly_income_aggregate(feed(spark, source, "ledger_entries", max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        # The few months meet in one file; coalesce would bring all of the state into that one task.
        _write_once(batch.withColumn("batch", F.lit(batch_id)).repartition(1), f"{target}/batch={batch_id}")

    writer = agg.writeStream.outputMode("complete").foreachBatch(write)
    return _start(writer, checkpoint, available_now)


# ---------------------------------------------------------------- reminders

TRACKED = T.StructType([
    T.StructField("bill_id", T.LongType()),
    T.StructField("reminder_count", T.IntegerType()),
    T.StructField("last_reminder_date", T.DateType()),
])


def start_reminder_tracking(
    spark: SparkSession, source: str, bills: DataFrame, store: TableStore, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Per bill, keeps the reminder count and the highest-seq reminder's date as reminders stream in.

    Running aggregates live in the stream's state; each micro-batch emits only
    the bills whose aggregate changed (update mode) and merges them into the
    `reminder_tracking` table of `store`, rewriting only the parts that hold those
    bills. The batch id is published with the table, so a
    replayed batch is recognised and skipped.
    """
    per_bill = (
        feed(spark, source, "reminder_requests", max_files_per_trigger)
        .where(F.col("bill_id").isNotNull())
        .groupBy("bill_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.max_by("reminder_date", "seq").alias("_last"))
    )
    stored = bills.select(F.col("id").alias("bill_id"), "reminder_count")

    def write(batch: DataFrame, batch_id: int) -> None:
        done = store.high_water("reminder_tracking")
        if done is not None and batch_id <= done:
            return
        changed = stored.join(batch, "bill_id", "inner").select(
            "bill_id",
            (F.coalesce("reminder_count", F.lit(0)) + F.col("_n")).cast("int").alias("reminder_count"),
            parse_ymd("_last").alias("last_reminder_date"),
        ).checkpoint()
        rows, untouched = store.split(
            "reminder_tracking", keys=changed.select("bill_id"), key="bill_id", schema=TRACKED
        )
        merged = rows.join(changed.select("bill_id"), "bill_id", "left_anti").unionByName(changed)
        path = store.stage_parts("reminder_tracking", merged, "bill_id")
        store.publish(replace={"reminder_tracking": untouched + path}, high_water={"reminder_tracking": batch_id})

    writer = per_bill.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, available_now)


def tracked_reminders(store: TableStore) -> DataFrame:
    """The reminder_tracking table as last published by the stream."""
    return store.read("reminder_tracking", TRACKED)


# ---------------------------------------------------------------- settlement


def start_settlement(
    spark: SparkSession, source: str, store: TableStore, as_of, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Settles payment requests as they arrive, publishing bills, ledger and outcomes together per batch.

    The store's tables when the stream first starts are the base. A batch decides
    the bills it names, from all requests for them so far, so outcomes equal one
    batch settlement over everything received; other bills, lines and outcomes stay
    as they are. New ledger lines get ids above all earlier ones, and a bill's line
    keeps the id it was first written with. The requests received are published with
    what they changed, so a batch that was stopped anywhere before that runs again as
    if for the first time, and one that was published is skipped.
    """
    _, tables = store.published()
    if "base_bills" not in tables:
        store.publish(replace={
            f"base_{n}": tables[n][0] for n in ("bills", "customers", "ledger_entries") if n in tables
        })

    def write(batch: DataFrame, batch_id: int) -> None:
        done = store.high_water("stream_requests")
        if done is not None and batch_id <= done:
            return
        received = store.stage("stream_requests", batch)
        batch = spark.read.schema(schemas.PAYMENT_REQUESTS).parquet(received)
        base_ledger = store.read("base_ledger_entries", schemas.LEDGER)
        customers = store.read("base_customers", schemas.CUSTOMERS)
        settles = batch.where(F.col("kind") == "settle")
        named = settles.where(F.col("bill_id").isNotNull()).select("bill_id").distinct().checkpoint()
        ids = named.withColumnRenamed("bill_id", "id")
        logged = store.read("stream_requests", schemas.PAYMENT_REQUESTS).unionByName(batch)
        requests = logged.join(named, "bill_id", "left_semi").select(*batch.columns).unionByName(
            settles.where(F.col("bill_id").isNull())
        )
        base_rows, _ = store.split("base_bills", keys=ids, schema=schemas.BILLS)
        last_id = store.high_water("ledger_entries")
        outcomes, decided, posted = billing.settle_bills(base_rows, customers, requests, base_ledger, as_of, last_id)

        known, other_reports = store.split(
            "settlement_outcomes", keys=outcomes.select("seq"), key="seq", schema=outcomes.schema
        )
        report = store.stage_parts(
            "settlement_outcomes", known.join(outcomes.select("seq"), "seq", "left_anti").unionByName(outcomes), "seq"
        )
        written, other_lines = store.split("stream_postings", keys=named, key="bill_id", schema=schemas.LEDGER)
        first_ids = written.select("bill_id", F.col("id").alias("_first"))
        lines = posted.join(first_ids, "bill_id", "left").withColumn("id", F.coalesce("_first", "id")).drop("_first")
        postings = store.stage_parts(
            "stream_postings", written.join(named, "bill_id", "left_anti").unionByName(lines), "bill_id"
        )
        newest = spark.read.schema(schemas.LEDGER).parquet(*postings).agg(F.max("id")).first()[0] if postings else None

        current, untouched = store.split("bills", keys=ids)
        merged = current.join(ids, "id", "left_anti").unionByName(decided.join(ids, "id", "left_semi"))
        staged = store.stage_parts("bills", merged)
        store.publish(
            replace={
                "bills": untouched + staged,
                "settlement_outcomes": other_reports + report,
                "stream_postings": other_lines + postings,
                "ledger_entries": store.published()[1].get("base_ledger_entries", ([], None))[0] + other_lines + postings,
            },
            append={"stream_requests": received},
            high_water={
                "ledger_entries": max((i for i in (last_id, newest) if i is not None), default=None), "stream_requests": batch_id,
            },
        )

    writer = feed(spark, source, "payment_requests", max_files_per_trigger).writeStream.foreachBatch(write)
    return _start(writer, checkpoint, available_now)
