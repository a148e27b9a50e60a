"""Data-quality counts over the raw feeds, one row per (table, rule), zeros included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_text, upper_is


def _rules(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """One aggregate pass over `df` counting each rule, unpivoted to (table_name, rule, rows)."""
    wide = df.agg(*[F.count_if(cond).cast("bigint").alias(name) for name, cond in rules.items()])
    return wide.unpivot([], list(rules), "rule", "rows").select(
        F.lit(table).alias("table_name"), "rule", "rows"
    )


def data_quality_report(customers: DataFrame, bills: DataFrame, ledger: DataFrame, expenses: DataFrame) -> DataFrame:
    """Rows breaking basic rules per table: blank names, bad phones, unknown statuses, missing links and dates."""
    cleaned_phone = F.translate("phone", " -", "")
    cust = _rules(customers, "customers", {
        "name_blank": F.coalesce(strip_text("name") == "", F.lit(True)),
        "phone_not_10_digits": ~F.coalesce(cleaned_phone.rlike(r"\A[0-9]{10}\z"), F.lit(False)),
        "status_unknown": ~F.coalesce(F.col("status").isin("ACTIVE", "INACTIVE", "SUSPENDED"), F.lit(False)),
    })

    bill_rules = _rules(bills, "bills", {
        "amount_null": F.col("amount").isNull(),
        "status_unknown": ~F.coalesce(F.col("status").isin("PAID", "UNPAID"), F.lit(False)),
        "paid_without_date": upper_is("status", "PAID") & F.col("payment_date").isNull(),
    })
    # Bills per customer_id first: the reseller's many bills become one row before the anti join.
    per_customer = bills.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    missing = per_customer.join(
        customers.select(F.col("id").alias("customer_id")), "customer_id", "left_anti"
    ).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows")).select(
        F.lit("bills").alias("table_name"), F.lit("customer_missing").alias("rule"), "rows"
    )

    distinct_ids = ledger.select("id", "bill_id").dropDuplicates(["id"])
    repeated = ledger.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("ledger_entries").alias("table_name"),
        F.lit("repeated_row").alias("rule"),
        (F.col("n") - distinct_ids.agg(F.count(F.lit(1))).scalar()).cast("bigint").alias("rows"),
    )
    # Copies share their bill_id: one exchange by bill_id serves de-duplication and the anti join.
    bill_missing = (
        ledger.where(F.col("bill_id").isNotNull())
        .select("id", "bill_id")
        .repartition("bill_id")
        .dropDuplicates(["bill_id", "id"])
        .join(bills.select(F.col("id").alias("bill_id")), "bill_id", "left_anti")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit("ledger_entries").alias("table_name"), F.lit("bill_missing").alias("rule"), "rows")
    )

    exp = _rules(expenses, "expenses", {
        "date_null": F.col("expense_date").isNull(),
        "amount_null": F.col("amount").isNull(),
    })
    return cust.unionByName(bill_rules).unionByName(missing).unionByName(repeated).unionByName(
        bill_missing
    ).unionByName(exp)

