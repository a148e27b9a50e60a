"""Exports: the ledger with receipt numbers, and the monthly report's three datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators import reports

EXPORT_SCHEMA = T.StructType(schemas.LEDGER.fields + [T.StructField("receipt_no", T.StringType())])


# NULL has a mark of its own, so empty text stays empty text, and text that looks like the mark gets
# one more backslash; timestamps keep their microseconds.
_EXACT = {
    "nullValue": r"\N",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _texts(rows: DataFrame, change) -> DataFrame:
    """Applies `change` to every text column."""
    return rows.select(*[change(F.col(c)).alias(c) if kind == "string" else c for c, kind in rows.dtypes])


def _shielded(text):
    return F.when(text.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unshielded(text):
    return F.when(text.rlike(r"\A\\{2,}N\z"), F.substr(text, F.lit(2))).otherwise(text)


def transactions_with_receipts(ledger: DataFrame, bills: DataFrame) -> DataFrame:
    """Every ledger row (repeats kept) with the receipt_no of its bill; unmatched rows keep NULL."""
    receipts = bills.select(F.col("id").alias("_bill"), "receipt_no")
    j = ledger.join(receipts, ledger.bill_id == receipts._bill, "left")
    return j.select(*[f.name for f in EXPORT_SCHEMA.fields])


def export_transactions(spark: SparkSession, ledger: DataFrame, bills: DataFrame, out_path: str) -> DataFrame:
    """Writes the ledger with receipts as CSV with a header; writes nothing for an empty ledger.

    Returns the exported rows read back from the written files.
    """
    if ledger.isEmpty():
        return spark.createDataFrame([], EXPORT_SCHEMA)
    rows = transactions_with_receipts(ledger, bills)
    # Text is written as stored: no trimming, empty text distinct from NULL.
    (
        _texts(rows, _shielded).write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .options(**_EXACT)
        .csv(out_path)
    )
    return _texts(
        spark.read.schema(EXPORT_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .options(**_EXACT)
        .csv(out_path),
        _unshielded,
    )


def export_monthly_report(
    spark: SparkSession,
    customers: DataFrame,
    bills: DataFrame,
    expenses: DataFrame,
    month: str,
    out_root: str,
) -> DataFrame:
    """Writes summary, income and expenses datasets under <out_root>/<month>/ and describes them.

    Income and expenses each end with a TOTAL row. Returns one row per dataset:
    dataset, detail_rows (rows before TOTAL) and total (NULL for the summary),
    computed from the written files.
    """
    folder = f"{out_root.rstrip('/')}/{month}"
    summary = reports.month_summary(customers, bills, expenses, month)
    income = reports.detail_with_total(reports.month_income_detail(bills, customers, month))
    spent = reports.detail_with_total(reports.month_expense_detail(expenses, month))
    for name, df in (("summary", summary), ("income", income), ("expenses", spent)):
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")

    def describe(name: str, amount: str | None) -> DataFrame:
        df = spark.read.parquet(f"{folder}/{name}")
        if amount is None:
            return df.agg(F.count(F.lit(1)).alias("detail_rows")).select(
                F.lit(name).alias("dataset"), "detail_rows", F.lit(None).cast("decimal(28,2)").alias("total")
            )
        return df.agg(
            F.count_if(~F.col("is_total")).alias("detail_rows"),
            F.max(F.when(F.col("is_total"), F.col(amount))).cast("decimal(28,2)").alias("total"),
        ).select(F.lit(name).alias("dataset"), "detail_rows", "total")

    return describe("summary", None).unionByName(describe("income", "amount")).unionByName(
        describe("expenses", "amount")
    )
