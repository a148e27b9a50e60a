"""Streaming jobs runnable on a tables folder: the table files act as the feeds.

Each job reads its feed until all available files are processed
(trigger availableNow), keeps its checkpoint under the session's shared
checkpoint folder, and returns the final result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..plans.jobs import DEFAULT_AS_OF, new_work_folder
from ..plans.store import TableStore
from ..sources.tables import read_table
from . import feeds


def feed_path(tables_dir: str, name: str) -> str:
    """The feed of one table: a pattern matching the table's file or folder of files."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def stream_ledger_ingest(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    root = new_work_folder(spark, "ledger_ingest", work)
    q = feeds.start_ledger_ingest(spark, feed_path(tables_dir, "ledger_entries"), f"{root}/ledger", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(schemas.LEDGER).parquet(f"{root}/ledger")


def stream_monthly_income(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    root = new_work_folder(spark, "monthly_income", work)
    q = feeds.start_monthly_income(spark, feed_path(tables_dir, "ledger_entries"), f"{root}/income", f"{root}/checkpoint")
    q.awaitTermination()
    return feeds.latest_batch(spark, f"{root}/income")


def stream_reminder_tracking(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    root = new_work_folder(spark, "reminder_tracking", work)
    bills = read_table(spark, tables_dir, "bills")
    store = TableStore(spark, f"{root}/store")
    q = feeds.start_reminder_tracking(
        spark, feed_path(tables_dir, "reminder_requests"), bills, store, f"{root}/checkpoint"
    )
    q.awaitTermination()
    return feeds.tracked_reminders(TableStore(spark, store.root))


def stream_settlement(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, work: str | None = None
) -> DataFrame:
    root = new_work_folder(spark, "settlement_stream", work)
    store = TableStore.adopt(spark, f"{root}/store", tables_dir)
    q = feeds.start_settlement(spark, feed_path(tables_dir, "payment_requests"), store, as_of, f"{root}/checkpoint")
    q.awaitTermination()
    return TableStore(spark, f"{root}/store").read_report("settlement_outcomes")
