"""How billed revenue and the customer base change from month to month.

Bills are first summed per customer and month, which collapses the reseller
account before any shuffle. What follows works on at most one row per customer
and month, so a customer's history is never longer than the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import bill_is_paid, exactly, to_datetime
from .metrics import DEC28

_MONTH = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"


def _month_number(month: str) -> Column:
    """Months since year 0 of a yyyy-MM text."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def _month_text(number: str) -> Column:
    return F.format_string("%04d-%02d", F.expr(f"int({number} div 12)"), F.col(number) % 12 + 1)


def _total(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(DEC28)


def billed_months(bills: DataFrame) -> DataFrame:
    """customer_id, month (a running number), revenue and collected, for every month a customer has bills of.

    Bills without a customer or a valid month are left out.
    """
    valid = bills.where(F.col("customer_id").isNotNull() & F.col("bill_month").rlike(_MONTH))
    return valid.groupBy("customer_id", _month_number("bill_month").alias("month")).agg(
        _total("amount").alias("revenue"), _total(F.when(bill_is_paid(), F.col("amount"))).alias("collected")
    )


def recurring_revenue_movements(bills: DataFrame) -> DataFrame:
    """Each month's billed revenue, and what changed it since the month before.

    The change of every customer goes to one column, with its sign: new_revenue
    (first bills ever), returned (bills again after a gap), expansion or
    contraction (bills in both months) or lost (no bills any more). So opening plus
    these five is closing. Months without bills are included.
    """
    months = billed_months(bills)
    history = Window.partitionBy("customer_id").orderBy("month")
    known = months.select(
        "month", "revenue", F.lag("month").over(history).alias("_last"), F.lag("revenue").over(history).alias("_was"),
        F.lead("month").over(history).alias("_next"),
    )
    kept = F.col("_last") == F.col("month") - 1
    change = F.col("revenue") - F.col("_was")
    # A month's revenue counts in that month, and as opening or loss in the one after it.
    this_month = F.struct(
        F.col("month"), F.lit(None).cast(DEC28).alias("opening"),
        F.when(F.col("_last").isNull(), F.col("revenue")).alias("new_revenue"),
        F.when(~kept, F.col("revenue")).alias("returned"),
        F.when(kept & (change > 0), change).cast(DEC28).alias("expansion"),
        F.when(kept & (change < 0), change).cast(DEC28).alias("contraction"),
        F.lit(None).cast(DEC28).alias("lost"), F.col("revenue").alias("closing"),
    )
    none = lambda name: F.lit(None).cast(DEC28).alias(name)
    month_after = F.struct(
        (F.col("month") + 1).alias("month"), F.col("revenue").alias("opening"), none("new_revenue"), none("returned"),
        none("expansion"), none("contraction"),
        F.when(F.coalesce(F.col("_next") > F.col("month") + 1, F.lit(True)), -F.col("revenue")).cast(DEC28).alias("lost"),
        none("closing"),
    )
    figures = ("opening", "new_revenue", "returned", "expansion", "contraction", "lost", "closing")
    moved = known.select(F.inline(F.array(this_month, month_after))).groupBy("month").agg(*(_total(c).alias(c) for c in figures))
    calendar = months.agg(F.min("month").alias("_from"), F.max("month").alias("_to")).select(
        F.explode(F.sequence("_from", "_to")).alias("month")
    )
    return calendar.join(moved, "month", "left").orderBy("month").select(
        _month_text("month").alias("month"), *(F.coalesce(c, F.lit(0)).cast(DEC28).alias(c) for c in figures)
    )


def customer_retention_by_cohort(bills: DataFrame) -> DataFrame:
    """How many customers first billed in one month are billed in each later month, and what they paid then.

    One row per cohort and month_no, from 0 (the cohort's own month) to the last
    month with bills, months without bills included.
    """
    months = billed_months(bills)
    followed = months.withColumn("_cohort", F.min("month").over(Window.partitionBy("customer_id")))
    active = followed.groupBy("_cohort", "month").agg(F.count(F.lit(1)).alias("billed"), _total("collected").alias("collected"))
    # Everyone in a cohort is billed in its first month.
    sizes = active.where(F.col("_cohort") == F.col("month")).select("_cohort", F.col("billed").alias("customers"))
    last = months.agg(F.max("month")).scalar()
    grid = sizes.withColumn("_last", last).withColumn("month", F.explode(F.sequence("_cohort", "_last")))
    billed = F.coalesce("billed", F.lit(0))
    return grid.join(active, ["_cohort", "month"], "left").select(
        _month_text("_cohort").alias("cohort"), (F.col("month") - F.col("_cohort")).alias("month_no"), "customers",
        billed.alias("billed"), (billed / F.col("customers")).alias("retention"),
        F.coalesce("collected", F.lit(0)).cast(DEC28).alias("collected"),
    )


def _month_at(as_of) -> Column:
    now = to_datetime(as_of)
    return F.lit(now.year * 12 + now.month - 1)


def missed_billing(customers: DataFrame, bills: DataFrame, as_of) -> DataFrame:
    """customer_id, month and expected amount of every month for which a customer should have a bill but has none.

    Bills are due from the first to the last billed month and, for a customer whose
    status is exactly ACTIVE, on to the month of as_of; one never billed is due that
    month alone. Later months are never due.
    """
    now = _month_at(as_of)
    months = billed_months(bills).groupBy("customer_id").agg(F.collect_set("month").alias("_months"))
    active = exactly("status", "ACTIVE")
    first = F.coalesce(F.array_min("_months"), F.when(active, now))
    last = F.when(active, now).otherwise(F.least(F.array_max("_months"), now))
    due = F.when(first <= last, F.sequence(first, last))
    missed = F.explode(F.array_except(due, F.coalesce("_months", F.array().cast("array<int>")))).alias("_month")
    return (
        customers.select(F.col("id").alias("customer_id"), "status", "monthly_amount").join(months, "customer_id", "left")
        .select("customer_id", missed, F.col("monthly_amount").alias("expected"))
        .select("customer_id", _month_text("_month").alias("month"), "expected")
    )


def customer_month_history(bills: DataFrame, as_of) -> DataFrame:
    """What each customer was billed, had paid and still owed, month by month up to that of as_of.

    A bill counts as paid in the month of its payment date, or in its own month if it
    has none or an earlier one. As that never comes before the bill's month, what is
    open at a month's end is everything billed so far less everything paid so far.
    """
    month = _month_number("bill_month")
    paid_in = F.greatest(month, F.coalesce(F.year("payment_date") * 12 + F.month("payment_date") - 1, month))
    moved = lambda at, billed, paid: F.struct(at.alias("_month"), F.lit(billed).alias("_billed"), F.lit(paid).alias("_paid"))
    both = F.array(moved(month, 1, 0), moved(paid_in, 0, 1))
    moves = (
        bills.where(F.col("customer_id").isNotNull() & F.col("bill_month").rlike(_MONTH))
        .select("customer_id", "amount", F.explode(F.when(bill_is_paid(), both).otherwise(F.slice(both, 1, 1))).alias("_move"))
        .select("customer_id", "amount", "_move.*").groupBy("customer_id", "_month").agg(
            _total(F.when(F.col("_billed") == 1, F.col("amount"))).alias("billed"),
            _total(F.when(F.col("_paid") == 1, F.col("amount"))).alias("collected"), F.sum(F.col("_billed") - F.col("_paid")).alias("_opened"),
        )
    )
    now = _month_at(as_of)
    months = moves.groupBy("customer_id").agg(F.min("_month").alias("_first")).where(F.col("_first") <= now).select(
        "customer_id", F.explode(F.sequence("_first", now)).alias("_month")
    )
    so_far = Window.partitionBy("customer_id").orderBy("_month")
    known = lambda c: F.coalesce(c, F.lit(0)).cast(DEC28)
    return months.join(moves, ["customer_id", "_month"], "left").select(
        "customer_id", _month_text("_month").alias("month"), known("billed").alias("billed"), known("collected").alias("collected"),
        F.sum(F.coalesce("_opened", F.lit(0))).over(so_far).alias("open_bills"),
        F.sum(known("billed") - known("collected")).over(so_far).cast(DEC28).alias("open_amount"),
    )
