"""Income of the coming months, from what is owed, what will be billed and what else comes in.

How customers pay is learned as a curve: of the money still owed some months
after its bill month, the share that arrives in that month. The curve is then
run forward over today's open bills and over the bills that the active customers
will get. Tables are summed by month first, so everything after that handles a
few hundred rows however many bills there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ledger import distinct_entries
from ..functions.text import bill_is_open, bill_is_paid, literal, parse_ymd, to_datetime

HORIZON = 6  # months ahead
PAST_MONTHS = 12  # months that tell how bills reach the ledger and what other income there is
LAST_LAG = 12  # money owed for longer is paid at one common rate


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def balances(bills: DataFrame, as_of) -> DataFrame:
    """amount per age (months since the bill month) and lag (months from bill to payment, null while owed).

    Bills are seen as they stood at as_of: later ones are left out and later
    payments not yet made. Paid bills without a payment date tell nothing.
    """
    now = to_datetime(as_of)
    month = _month_number(parse_ymd(F.concat("bill_month", F.lit("-01"))))
    paid = bill_is_paid("status") & (F.col("payment_date") <= literal(now))
    owed = bill_is_open("status") | (F.col("payment_date") > literal(now))
    return (
        bills.where("amount is not null").where(F.coalesce(paid, F.lit(False)) | F.coalesce(owed, F.lit(False)))
        .select(
            "amount", (F.lit(now.year * 12 + now.month) - month).alias("age"),
            F.when(paid, F.greatest(_month_number(F.col("payment_date")) - month, F.lit(0))).alias("lag"),
        )
        .where("age >= 0").groupBy("age", "lag").agg(F.sum("amount").cast("double").alias("amount"))
    )


def payment_rates(owed: DataFrame) -> DataFrame:
    """lag and rate: the share of the money still owed at that lag which is paid in its month.

    Only whole months count, so the current one teaches nothing yet.
    """
    last = F.least(F.coalesce("lag", "age"), F.col("age") - 1)
    months = owed.where("age > 0").withColumn("_at", F.explode(F.sequence(F.lit(0), last)))
    paid = F.when(F.col("_at") == F.col("lag"), F.col("amount")).otherwise(0.0)
    return months.groupBy(F.least("_at", F.lit(LAST_LAG)).alias("lag")).agg(
        F.coalesce(F.try_divide(F.sum(paid), F.sum("amount")), F.lit(0.0)).alias("rate")
    )


def income_forecast(
    ledger: DataFrame, bills: DataFrame, customers: DataFrame, as_of, horizon: int = HORIZON
) -> DataFrame:
    """month, from_open_bills, from_coming_bills, other_income and income for each of the next `horizon` months.

    Bill income is scaled by how much of the paid bills the ledger has shown over
    the past year; other income is that year's monthly average.
    """
    spark = bills.sparkSession
    now = to_datetime(as_of)
    this_month = literal(now.date().replace(day=1))
    seen = balances(bills, as_of).checkpoint()

    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    monthly = customers.where("status = 'ACTIVE' and monthly_amount > 0").agg(F.sum("monthly_amount").cast("double").alias("amount"))
    coming = monthly.withColumn("_in", ahead).select("amount", (-F.col("_in")).alias("age"), F.lit(False).alias("open"))
    owed = seen.where("lag is null").select("amount", "age", F.lit(True).alias("open")).unionByName(coming)
    steps = (
        owed.withColumn("ahead", ahead).withColumn("lag", F.least(F.col("age") + F.col("ahead"), F.lit(LAST_LAG)))
        .where("lag >= 0").join(payment_rates(seen), "lag", "left").withColumn("rate", F.coalesce("rate", F.lit(0.0)))
    )
    # One small window per bill month.
    earlier = Window.partitionBy("open", "age").orderBy("ahead").rowsBetween(Window.unboundedPreceding, -1)
    left = F.coalesce(F.product(1 - F.col("rate")).over(earlier), F.lit(1.0))
    paid = steps.withColumn("paid", F.col("amount") * left * F.col("rate")).groupBy("ahead").agg(
        F.sum(F.when(F.col("open"), F.col("paid"))).alias("_open"), F.sum(F.when(~F.col("open"), F.col("paid"))).alias("_coming")
    )

    past = (F.col("payment_date") >= F.add_months(this_month, -PAST_MONTHS)) & (F.col("payment_date") < this_month)
    entries = distinct_entries(ledger.where(past), "amount", "bill_id")
    posted = entries.where("bill_id is not null").agg(F.sum("amount").cast("double")).scalar()
    other = entries.where("bill_id is null").agg(F.sum("amount").cast("double")).scalar()
    settled = bills.where(bill_is_paid("status") & past).agg(F.sum("amount").cast("double")).scalar()
    shown = F.coalesce(F.try_divide(posted, settled), F.lit(1.0))

    money = lambda c: F.coalesce(c, F.lit(0.0)).cast("decimal(28,2)")
    return (
        spark.range(1, horizon + 1).select(F.col("id").cast("int").alias("ahead")).join(paid, "ahead", "left")
        .select(
            F.date_format(F.add_months(this_month, F.col("ahead")), "yyyy-MM").alias("month"),
            money(F.col("_open") * shown).alias("from_open_bills"), money(F.col("_coming") * shown).alias("from_coming_bills"),
            money(other / PAST_MONTHS).alias("other_income"),
        )
        .withColumn("income", (F.col("from_open_bills") + F.col("from_coming_bills") + F.col("other_income")).cast("decimal(28,2)"))
        .orderBy("month")
    )
