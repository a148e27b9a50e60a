"""Account statements: every charge and payment of a customer with the balance after it.

The reseller account has far more lines than one task should sort and add up.
All lines are therefore numbered in one distributed order and cut into stretches
of at most STRETCH lines; balances run within a stretch and start from the sum
of the customer's earlier stretches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import with_positions
from ..functions.text import bill_is_paid
from .metrics import DEC28

STRETCH = 100_000


def customer_account_statements(customers: DataFrame, bills: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """customer_id, line_no, line_time, kind, bill_id, bill_month, amount and balance, one row per line.

    Every bill of a known customer is a charge when it was created and, if paid,
    a payment when it was paid. Lines without a time come last, charges come before
    payments of the same moment. A missing amount leaves the balance as it is.
    """
    line = lambda kind, time: F.struct(F.lit(kind).alias("kind"), F.col(time).alias("line_time"))
    known = customers.select(F.col("id").alias("customer_id"))
    lines = (
        bills.join(known, "customer_id", "left_semi")
        .withColumn("_line", F.explode(F.when(
            bill_is_paid(), F.array(line("charge", "created_at"), line("payment", "payment_date"))
        ).otherwise(F.array(line("charge", "created_at")))))
        .select("customer_id", "_line.*", F.col("id").alias("bill_id"), "bill_month", "amount")
        .withColumn("_undated", F.col("line_time").isNull())
    )
    placed = with_positions(
        lines, "customer_id", "_undated", "line_time", "kind", "bill_id", "amount", "bill_month", name="_position"
    ).withColumn("_stretch", F.expr(f"_position div {stretch}"))
    change = F.coalesce(F.when(F.col("kind") == "charge", F.col("amount")).otherwise(-F.col("amount")), F.lit(0)).cast(DEC28)
    running = placed.withColumn(
        "_moved", F.sum(change).over(Window.partitionBy("customer_id", "_stretch").orderBy("_position"))
    )
    # One row per customer and stretch.
    sums = placed.groupBy("customer_id", "_stretch").agg(F.sum(change).alias("_sum"), F.min("_position").alias("_from"))
    account = Window.partitionBy("customer_id").orderBy("_stretch")
    before = sums.select(
        "customer_id", "_stretch", (F.sum("_sum").over(account) - F.col("_sum")).alias("_before"),
        F.min("_from").over(account).alias("_first"),
    )
    return running.join(before, ["customer_id", "_stretch"]).select(
        "customer_id", (F.col("_position") - F.col("_first") + 1).alias("line_no"), "line_time", "kind", "bill_id",
        "bill_month", "amount", (F.col("_before") + F.col("_moved")).cast(DEC28).alias("balance"),
    )
