"""Double-entry accounts: every bill, ledger entry and expense as a debit and a credit of the same amount.

A bill is owed to the business (receivables) and earned (sales). Income turns what is
owed, or other income, into money, and an expense spends money.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ledger import distinct_entries
from ..functions.text import month_of
from .metrics import DEC28


def journal(bills: DataFrame, ledger: DataFrame, expenses: DataFrame) -> DataFrame:
    """kind, item_id, month, account, debit and credit: two lines per item with an amount.

    Ledger rows that share an id are one entry. An item without any date has no month.
    """
    entries = distinct_entries(ledger, "amount", "bill_id", "payment_date", "date", "created_at")
    paid_for = F.when(F.col("bill_id").isNotNull(), "receivables").otherwise("other_income")

    def items(rows: DataFrame, kind: str, date: Column, debit: str, credit: Column) -> DataFrame:
        side = lambda account, left, right: F.struct(account.alias("account"), left.cast(DEC28).alias("debit"), right.cast(DEC28).alias("credit"))
        amount, nothing = F.col("amount"), F.lit(0)
        lines = F.explode(F.array(side(F.lit(debit), amount, nothing), side(credit, nothing, amount))).alias("_line")
        return rows.where("amount is not null").select(
            F.lit(kind).alias("kind"), F.col("id").alias("item_id"), month_of(date).alias("month"), lines
        ).select("kind", "item_id", "month", "_line.*")

    return reduce(DataFrame.unionByName, [
        items(bills, "bill", F.col("created_at"), "receivables", F.lit("sales")),
        items(entries, "income", F.coalesce("payment_date", "date", "created_at"), "money", paid_for),
        items(expenses, "expense", F.coalesce(F.col("expense_date").cast("timestamp_ntz"), "created_at"), "expenses", F.lit("money")),
    ])


def trial_balance(lines: DataFrame) -> DataFrame:
    """month, account, debit, credit and balance of journal lines; undated items come before all months.

    Lines are summed where they are read; the running balance sees one row per month and account.
    """
    sums = lines.groupBy("month", "account").agg(F.sum("debit").cast(DEC28).alias("debit"), F.sum("credit").cast(DEC28).alias("credit"))
    so_far = Window.partitionBy("account").orderBy(F.asc_nulls_first("month"))
    return sums.withColumn("balance", F.sum(F.col("debit") - F.col("credit")).over(so_far).cast(DEC28))
