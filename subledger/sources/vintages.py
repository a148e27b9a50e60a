"""Bringing tables of older layouts into the current schemas.

Older dumps lack columns and keep amounts and dates as text. Conforming is one
projection per vintage: present columns are parsed or cast, absent ones get the
column's default (only when the column is added; NULLs already stored stay
NULL), and the vintages are then unioned by name. Unparseable values become NULL
and are reported per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.text import parse_money, parse_ymd, strip_text

# Values a column takes when an older layout lacks it entirely.
ADDED_DEFAULTS = {
    "customers": {"status": "ACTIVE"},
    "bills": {"tax": 0, "discount": 0, "reminder_count": 0},
}


def _conformed(name: str, source_col: Column, target: T.DataType) -> Column:
    if isinstance(target, T.DecimalType):
        return parse_money(source_col.cast("string"))
    if isinstance(target, T.DateType):
        return parse_ymd(source_col.cast("string"))
    return source_col.try_cast(target)


def conform_schema(
    df: DataFrame,
    schema: T.StructType,
    defaults: dict[str, object] | None = None,
    renames: dict[str, str] | None = None,
) -> DataFrame:
    """Projects `df` onto `schema`: same-typed columns pass unchanged, text is parsed, missing columns get defaults."""
    defaults = defaults or {}
    renames = renames or {}
    present = {renames.get(c, c): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name)
        if src is None:
            value = defaults.get(field.name)
            cols.append(F.lit(value).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(src).alias(field.name))
        else:
            cols.append(_conformed(field.name, F.col(src), field.dataType).alias(field.name))
    return df.select(*cols)


def conform_customer_vintages(customers: DataFrame, legacy_customers: DataFrame) -> DataFrame:
    """Current customers plus older-layout customers (plan renamed to plan_name; no email or amount)."""
    older = conform_schema(legacy_customers, schemas.CUSTOMERS, renames={"plan": "plan_name"})
    return conform_schema(customers, schemas.CUSTOMERS).unionByName(older)


def conform_bill_vintages(bills: DataFrame, legacy_bills: DataFrame) -> DataFrame:
    """Current bills (rejected NULL) plus older text-layout bills with parsed amount and due date.

    `rejected` lists, in the order amount,due_date, the fields whose text was
    non-empty after trimming but did not parse.
    """
    current = conform_schema(bills, schemas.BILLS).withColumn("rejected", F.lit(None).cast("string"))

    def bad(field: str) -> Column:
        text = F.coalesce(strip_text(F.col(f"_raw_{field}")), F.lit(""))
        return F.when((text != "") & F.col(field).isNull(), F.lit(field))

    # Keep the original text beside the parsed values to report what did not parse.
    raw_fields = [T.StructField("_raw_amount", T.StringType()), T.StructField("_raw_due_date", T.StringType())]
    older = conform_schema(
        legacy_bills.withColumn("_raw_amount", F.col("amount")).withColumn("_raw_due_date", F.col("due_date")),
        T.StructType(schemas.BILLS.fields + raw_fields),
        ADDED_DEFAULTS["bills"],
    )
    rejected = F.concat_ws(",", bad("amount"), bad("due_date"))
    older = older.withColumn("rejected", F.when(rejected != "", rejected)).drop("_raw_amount", "_raw_due_date")
    return current.unionByName(older)
