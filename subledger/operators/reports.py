"""The monthly report: seven summary metrics, income and expense detail with TOTAL rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import exactly, in_range, month_range, sum0

DEC28 = "decimal(28,2)"

# The summary's metric labels, in report order.
SUMMARY_METRICS = [
    "Total Customers",
    "Paid Bills",
    "Unpaid Bills",
    "Revenue (This Month)",
    "Expenses (This Month)",
    "Net Profit",
    "ARPU",
]


def month_summary(customers: DataFrame, bills: DataFrame, expenses: DataFrame, month: str) -> DataFrame:
    """Seven (ordinal, metric, value) rows: counts over all time, money for the month.

    Bills are scanned once with conditional aggregates; bills without a customer
    count here even though the register hides them.
    """
    start, end = month_range(month)
    paid = exactly("status", "PAID")
    b = bills.agg(
        F.count_if(paid).alias("paid"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != "PAID")).alias("unpaid"),
        sum0(F.when(paid & in_range("payment_date", start, end), F.col("amount"))).alias("revenue"),
    )
    n = customers.agg(F.count(F.lit(1))).scalar()
    spent = expenses.where(in_range("expense_date", start.date(), end.date())).agg(sum0("amount")).scalar()
    arpu = F.coalesce(F.bround(F.try_divide(F.col("revenue"), n), 2), F.lit(0))
    wide = b.select(
        n.cast(DEC28).alias("m1"),
        F.col("paid").cast(DEC28).alias("m2"),
        F.col("unpaid").cast(DEC28).alias("m3"),
        F.col("revenue").cast(DEC28).alias("m4"),
        spent.cast(DEC28).alias("m5"),
        (F.col("revenue") - spent).cast(DEC28).alias("m6"),
        arpu.cast(DEC28).alias("m7"),
    )
    pairs = ", ".join(f"{i + 1}, '{name}', m{i + 1}" for i, name in enumerate(SUMMARY_METRICS))
    return wide.selectExpr(f"stack({len(SUMMARY_METRICS)}, {pairs}) as (ordinal, metric, value)").select(
        F.col("ordinal").cast("int"), "metric", F.col("value").cast(DEC28)
    )


def month_income_detail(bills: DataFrame, customers: DataFrame, month: str) -> DataFrame:
    """Bills exactly PAID with payment_date in the month, of existing customers."""
    start, end = month_range(month)
    paid = bills.where(exactly("status", "PAID") & in_range("payment_date", start, end))
    names = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer"))
    return paid.join(names, "customer_id", "inner").select(
        F.col("id").alias("bill_id"), "customer", "bill_month", "amount",
        F.date_format("payment_date", "yyyy-MM-dd HH:mm:ss").alias("payment_date"),
    )


def month_expense_detail(expenses: DataFrame, month: str) -> DataFrame:
    """Expenses dated in the month."""
    start, end = month_range(month)
    return expenses.where(in_range("expense_date", start.date(), end.date())).select(
        "id", "category", "description", "amount", "payment_method",
        F.col("expense_date").cast("string").alias("expense_date"),
    )


def detail_with_total(detail: DataFrame) -> DataFrame:
    """Appends a TOTAL row: the label in the third column and the sum of the fourth (0 if no rows).

    All detail columns except the amount are written as text so the label fits.
    """
    cols = detail.columns
    label_col, amount_col = cols[2], cols[3]
    as_text = detail.select(
        *[F.col(c) if c == amount_col else F.col(c).cast("string").alias(c) for c in cols]
    ).withColumn("is_total", F.lit(False))
    total = detail.agg(sum0(amount_col).cast(DEC28).alias(amount_col)).select(
        *[
            F.col(amount_col) if c == amount_col
            else (F.lit("TOTAL") if c == label_col else F.lit(None).cast("string")).alias(c)
            for c in cols
        ]
    ).withColumn("is_total", F.lit(True))
    return as_text.withColumn(amount_col, F.col(amount_col).cast(DEC28)).unionByName(total)
