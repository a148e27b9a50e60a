"""Revenue, expense, profit and ARPU figures.

Every figure is a plain aggregate over pruned scans. Ledger figures first keep
one row per entry id (the extract repeats rows); figures that relate bills to
customers aggregate the bills per customer first, so the reseller account that
holds a large share of all bills collapses to one row per input split before
any shuffle or join sees it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ledger import distinct_entries
from ..functions.text import (
    bill_is_paid,
    in_range,
    literal,
    month_of,
    month_range,
    strip_text,
    sum0,
    to_date,
    to_datetime,
    upper_is,
)
from ..schemas import MONEY

DEC28 = "decimal(28,2)"


def _d28(c: Column) -> Column:
    return c.cast(DEC28)


def _one_row(df: DataFrame, *cols: Column) -> DataFrame:
    """A one-row frame of scalar columns (scalar subqueries evaluate once each)."""
    return df.sparkSession.range(1).select(*cols)


def percent_half_even(part: Column, whole: Column, places: int) -> Column:
    """100 * part / whole, rounded once, half to even, from the exact quotient and remainder; NULL if whole is 0."""
    cents = lambda c: (c.cast(DEC28) * F.lit(100)).cast("decimal(38,0)")
    scaled = F.abs(cents(part)) * F.lit(10 ** (places + 2)).cast("decimal(8,0)")
    unit = F.abs(F.when(whole != 0, cents(whole)))
    quotient = F.call_function("div", scaled, unit)
    rest = scaled - quotient * unit
    up = (2 * rest > unit) | ((2 * rest == unit) & (quotient % 2 == 1))
    sign = F.signum(part) * F.signum(whole)
    return sign * (quotient + up.cast("int")) / F.lit(float(10**places))


def share_of_total(grouped: DataFrame, value: str, places: int = 1, name: str = "share_pct") -> DataFrame:
    """Adds each group's percentage of the sum of `value` over all groups, rounded half-even.

    The grand total is a scalar subquery over the already-grouped rows, so no
    single-partition window is needed. NULL when the value or the total is NULL or 0.
    """
    total = grouped.agg(F.sum(value)).scalar()
    return grouped.withColumn(name, percent_half_even(F.col(value), total, places))


# ---------------------------------------------------------------- ledger income


def income_by_month(ledger: DataFrame) -> DataFrame:
    """month, income (0 when all amounts are NULL), entries: ledger income per payment month."""
    # Copies of an entry are identical, so filtering before de-duplication is exact and reaches the scan.
    entries = distinct_entries(ledger.where(F.col("payment_date").isNotNull()), "amount", "payment_date")
    return entries.groupBy(month_of("payment_date").alias("month")).agg(
        _d28(sum0("amount")).alias("income"), F.count(F.lit(1)).alias("entries")
    )


def expense_by_month(expenses: DataFrame) -> DataFrame:
    return (
        expenses.where(F.col("expense_date").isNotNull())
        .groupBy(month_of("expense_date").alias("month"))
        .agg(_d28(sum0("amount")).alias("expense"))
    )


def monthly_profit_trend(ledger: DataFrame, expenses: DataFrame) -> DataFrame:
    """Income, expense and profit for every month present in the ledger or the expenses, ascending.

    Both sides are reduced to one row per month before the full outer join, so
    the join handles a few hundred rows however large the tables are.
    """
    inc = income_by_month(ledger).select("month", "income")
    exp = expense_by_month(expenses)
    zero = F.lit(0).cast(DEC28)
    return (
        inc.join(exp, "month", "full_outer")
        .select(
            "month",
            F.coalesce("income", zero).alias("income"),
            F.coalesce("expense", zero).alias("expense"),
        )
        .withColumn("profit", _d28(F.col("income") - F.col("expense")))
        .orderBy("month")
    )


def running_profit_balance(ledger: DataFrame, expenses: DataFrame) -> DataFrame:
    """monthly_profit_trend plus the running total of profit since the first month.

    The window runs over the per-month rows only (one row per month), never over
    ledger or expense rows.
    """
    trend = monthly_profit_trend(ledger, expenses)
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return trend.withColumn("cumulative_profit", _d28(F.sum("profit").over(w))).orderBy("month")


def income_growth_month_over_month(ledger: DataFrame) -> DataFrame:
    """Each month's income against the previous calendar month (0 when that month has no entries)."""
    inc = income_by_month(ledger).select("month", "income")
    prev = inc.select(
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM").alias("month"),
        F.col("income").alias("prev_income"),
    )
    zero = F.lit(0).cast(DEC28)
    out = inc.join(prev, "month", "left").withColumn("prev_income", F.coalesce("prev_income", zero))
    growth = percent_half_even(F.col("income") - F.col("prev_income"), F.col("prev_income"), 2)
    return out.withColumn("growth_pct", growth).orderBy("month")


def day_profit(ledger: DataFrame, expenses: DataFrame, as_of) -> DataFrame:
    """One row for the calendar day of as_of: income, expense, profit (zeros when nothing matches)."""
    day = to_datetime(as_of).date()
    nxt = day + dt.timedelta(days=1)
    start, end = dt.datetime(day.year, day.month, day.day), dt.datetime(nxt.year, nxt.month, nxt.day)
    inc = distinct_entries(
        ledger.where(in_range("payment_date", start, end)), "amount"
    ).agg(_d28(sum0("amount"))).scalar()
    exp = expenses.where(F.col("expense_date") == literal(day)).agg(_d28(sum0("amount"))).scalar()
    return _one_row(
        ledger, literal(day).alias("day"), inc.alias("income"), exp.alias("expense"),
        _d28(inc - exp).alias("profit"),
    )


def month_profit(ledger: DataFrame, expenses: DataFrame, month: str) -> DataFrame:
    """One row for a yyyy-MM month: income, expense, profit (zeros when nothing matches)."""
    start, end = month_range(month)
    inc = distinct_entries(
        ledger.where(in_range("payment_date", start, end)), "amount"
    ).agg(_d28(sum0("amount"))).scalar()
    exp = expenses.where(in_range("expense_date", start.date(), end.date())).agg(_d28(sum0("amount"))).scalar()
    return _one_row(
        ledger, F.lit(month).alias("month"), inc.alias("income"), exp.alias("expense"),
        _d28(inc - exp).alias("profit"),
    )


def active_customer_count(customers: DataFrame) -> Column:
    """Number of customers whose status is exactly ACTIVE, as a scalar column."""
    return customers.where(F.col("status") == "ACTIVE").agg(F.count(F.lit(1))).scalar()


def month_arpu(ledger: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """This month's ledger income over today's ACTIVE customers, rounded half-even to cents (0 if none)."""
    month = to_datetime(as_of).strftime("%Y-%m")
    start, end = month_range(month)
    income = distinct_entries(
        ledger.where(in_range("payment_date", start, end)), "amount"
    ).agg(_d28(sum0("amount"))).scalar()
    active = active_customer_count(customers)
    arpu = F.coalesce(F.bround(F.try_divide(income, active), 2), F.lit(0)).cast(MONEY)
    return _one_row(
        ledger, F.lit(month).alias("month"), income.alias("income"),
        active.alias("active_customers"), arpu.alias("arpu"),
    )


def arpu_trend(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Each month's ledger income over today's ACTIVE count, unrounded; no rows when nobody is active."""
    active = active_customer_count(customers)
    return (
        income_by_month(ledger)
        .where(active > 0)
        .select("month", (F.col("income").cast("double") / active.cast("double")).alias("arpu"))
        .orderBy("month")
    )


# ---------------------------------------------------------------- bills


def bills_per_customer(bills: DataFrame) -> DataFrame:
    """Per customer_id: paid and unpaid counts (case ignored) and the paid amount (NULL as 0).

    Pre-aggregating here keeps the later join with customers one row per customer.
    """
    paid = bill_is_paid("status")
    return bills.groupBy("customer_id").agg(
        F.count_if(paid).alias("paid_bills"),
        F.count_if(upper_is("status", "UNPAID")).alias("unpaid_bills"),
        sum0(F.when(paid, F.col("amount"))).alias("paid_amount"),
    )


def dashboard_kpis(customers: DataFrame, bills: DataFrame, ledger: DataFrame, as_of) -> DataFrame:
    """Customer count; over bills of existing customers, paid and unpaid counts and all-time paid amount; ARPU."""
    per_customer = bills_per_customer(bills.select("customer_id", "status", "amount"))
    registered = per_customer.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    totals = registered.agg(
        F.coalesce(F.sum("paid_bills"), F.lit(0)).cast("bigint").alias("paid_bills"),
        F.coalesce(F.sum("unpaid_bills"), F.lit(0)).cast("bigint").alias("unpaid_bills"),
        _d28(sum0("paid_amount")).alias("total_revenue"),
    )
    arpu = month_arpu(ledger, customers, as_of).select("arpu").scalar()
    n = customers.agg(F.count(F.lit(1))).scalar()
    return totals.select(
        n.alias("total_customers"), "paid_bills", "unpaid_bills", "total_revenue", arpu.alias("arpu")
    )


def paid_revenue_by_bill_month(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Collected amounts per bill_month over paid bills of existing customers, ascending."""
    paid = bills.where(
        bill_is_paid("status") & F.col("amount").isNotNull() & F.col("bill_month").isNotNull()
    )
    per_key = paid.groupBy("customer_id", "bill_month").agg(F.sum("amount").alias("revenue"))
    registered = per_key.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    return (
        registered.groupBy("bill_month").agg(_d28(F.sum("revenue")).alias("revenue")).orderBy("bill_month")
    )


def collection_rate_by_month(bills: DataFrame) -> DataFrame:
    """Per bill_month: billed, collected over paid bills, and the collected fraction."""
    out = bills.where(F.col("bill_month").isNotNull()).groupBy("bill_month").agg(
        _d28(sum0("amount")).alias("billed"),
        _d28(sum0(F.when(bill_is_paid("status"), F.col("amount")))).alias("collected"),
    )
    return out.withColumn(
        "rate",
        F.when(F.col("billed") != 0, F.col("collected").cast("double") / F.col("billed").cast("double")),
    )


def days_to_pay_by_month(bills: DataFrame) -> DataFrame:
    """Per bill_month, over paid bills: count, mean and largest days from billing to payment, and late payments."""
    paid = bills.where(
        bill_is_paid("status")
        & F.col("bill_month").isNotNull()
        & F.col("created_at").isNotNull()
        & F.col("payment_date").isNotNull()
    )
    days = F.datediff(F.to_date("payment_date"), F.to_date("created_at"))
    late = F.to_date("payment_date") > F.col("due_date")
    return paid.groupBy("bill_month").agg(
        F.count(F.lit(1)).alias("bills"),
        F.avg(days).cast("double").alias("avg_days"),
        F.max(days).cast("int").alias("max_days"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_bills"),
    )


# ---------------------------------------------------------------- expenses and methods


def expenses_by_category(expenses: DataFrame, null_as_zero: bool = False) -> DataFrame:
    """All-time total per category as typed (NULL a group) with its share of the grand total."""
    total = F.sum("amount") if not null_as_zero else sum0("amount")
    grouped = expenses.groupBy("category").agg(_d28(total).alias("total"))
    return share_of_total(grouped, "total", 1)


def payments_by_method(ledger: DataFrame, start=None, end=None) -> DataFrame:
    """Ledger income per payment_method (NULL a group), optionally within inclusive dates, with shares."""
    rows = ledger
    start, end = to_date(start), to_date(end)
    if start is not None:
        rows = rows.where(F.col("payment_date") >= literal(dt.datetime(start.year, start.month, start.day)))
    if end is not None:
        nxt = end + dt.timedelta(days=1)
        rows = rows.where(F.col("payment_date") < literal(dt.datetime(nxt.year, nxt.month, nxt.day)))
    grouped = distinct_entries(rows, "amount", "payment_method").groupBy("payment_method").agg(
        _d28(sum0("amount")).alias("total")
    )
    return share_of_total(grouped, "total", 1)


def expense_trend_by_category(expenses: DataFrame) -> DataFrame:
    """Monthly totals per category key: the category stripped and lower-cased, empty as NULL."""
    key = F.lower(strip_text("category"))
    key = F.when(key != "", key)
    return (
        expenses.where(F.col("expense_date").isNotNull())
        .groupBy(month_of("expense_date").alias("month"), key.alias("category_key"))
        .agg(_d28(sum0("amount")).alias("total"), F.count(F.lit(1)).alias("expenses"))
    )


def _method_key(c: str) -> Column:
    key = F.lower(strip_text(c))
    return F.when(key != "", key)


def cash_flow_by_method_month(ledger: DataFrame, expenses: DataFrame) -> DataFrame:
    """Money in (ledger) and out (expenses) per month and normalised payment method, with the net."""
    inflow = (
        distinct_entries(ledger.where(F.col("payment_date").isNotNull()), "amount", "payment_date", "payment_method")
        .groupBy(month_of("payment_date").alias("month"), _method_key("payment_method").alias("method_key"))
        .agg(_d28(sum0("amount")).alias("inflow"))
    )
    outflow = (
        expenses.where(F.col("expense_date").isNotNull())
        .groupBy(month_of("expense_date").alias("month"), _method_key("payment_method").alias("method_key"))
        .agg(_d28(sum0("amount")).alias("outflow"))
    )
    zero = F.lit(0).cast(DEC28)
    joined = inflow.join(
        outflow,
        (inflow.month == outflow.month) & inflow.method_key.eqNullSafe(outflow.method_key),
        "full_outer",
    )
    return joined.select(
        F.coalesce(inflow.month, outflow.month).alias("month"),
        F.coalesce(inflow.method_key, outflow.method_key).alias("method_key"),
        F.coalesce(inflow.inflow, zero).alias("inflow"),
        F.coalesce(outflow.outflow, zero).alias("outflow"),
    ).withColumn("net", _d28(F.col("inflow") - F.col("outflow")))


def late_postings_by_month(ledger: DataFrame, expenses: DataFrame) -> DataFrame:
    """Rows recorded (created_at) in a later month than the month they belong to, per month and source."""
    entries = distinct_entries(
        ledger.where(
            F.col("payment_date").isNotNull()
            & F.col("created_at").isNotNull()
            & (month_of("created_at") > month_of("payment_date"))
        ),
        "amount", "payment_date", "created_at",
    )
    led = entries.groupBy(month_of("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), _d28(sum0("amount")).alias("amount")
    ).withColumn("source", F.lit("ledger"))
    exp = expenses.where(
        F.col("expense_date").isNotNull()
        & F.col("created_at").isNotNull()
        & (month_of("created_at") > month_of("expense_date"))
    ).groupBy(month_of("expense_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), _d28(sum0("amount")).alias("amount")
    ).withColumn("source", F.lit("expenses"))
    return led.unionByName(exp).select("month", "source", "rows", "amount")


def income_by_plan_month(ledger: DataFrame, bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Ledger income per month and the current plan of the paying customer (NULL when untraceable).

    Entries that name a bill are first de-duplicated and then shuffled to their bills,
    so that no task holds the tables of both steps at once. Entries without a bill
    (older postings, other income) could be a large share of the ledger; they skip
    the join, so NULL never becomes a hot key.
    """
    dated = ledger.where(F.col("payment_date").isNotNull()).select("id", "amount", "payment_date", "bill_id")
    linked = dated.where(F.col("bill_id").isNotNull()).dropDuplicates(["id", "bill_id"]).select(
        "bill_id", month_of("payment_date").alias("month"), "amount"
    )
    bill_customer = bills.select(F.col("id").alias("bill_id"), "customer_id")
    plan = customers.select(F.col("id").alias("customer_id"), "plan_name")
    # Summed per customer and month first, so that a customer with very many bills is a few rows in the next join.
    per_customer = linked.join(bill_customer, "bill_id", "left").groupBy("customer_id", "month").agg(
        F.sum("amount").alias("income"), F.count(F.lit(1)).alias("entries")
    )
    traced = per_customer.join(plan, "customer_id", "left")
    untraced = (
        distinct_entries(dated.where(F.col("bill_id").isNull()), "amount", "payment_date")
        .groupBy(month_of("payment_date").alias("month"))
        .agg(F.sum("amount").alias("income"), F.count(F.lit(1)).alias("entries"))
        .withColumn("plan_name", F.lit(None).cast("string"))
    )
    both = traced.select("month", "plan_name", "income", "entries").unionByName(untraced)
    return both.groupBy("month", "plan_name").agg(
        _d28(sum0("income")).alias("income"), F.sum("entries").cast("bigint").alias("entries")
    )


def approx_distinct_payers_by_month(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct payer names per payment month (HyperLogLog++; repeats do not change it)."""
    return (
        ledger.where(F.col("payment_date").isNotNull())
        .groupBy(month_of("payment_date").alias("month"))
        .agg(F.approx_count_distinct("customer", rsd).cast("bigint").alias("payers"))
    )


def approx_bill_amount_quantiles(bills: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of bill amounts per bill_month (Greenwald-Khanna sketch, mergeable)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        bills.where(F.col("bill_month").isNotNull() & F.col("amount").isNotNull())
        .groupBy("bill_month")
        .agg(q.alias("q"))
        .select(
            "bill_month",
            F.col("q")[0].cast(MONEY).alias("p50"),
            F.col("q")[1].cast(MONEY).alias("p90"),
            F.col("q")[2].cast(MONEY).alias("p99"),
        )
    )


# ---------------------------------------------------------------- customers


def customer_status_counts(customers: DataFrame) -> DataFrame:
    """Customers per exact status (NULL a group) with the share of all customers."""
    grouped = customers.groupBy("status").agg(F.count(F.lit(1)).alias("customers"))
    return share_of_total(grouped, "customers", 1)


def distinct_statuses(customers: DataFrame) -> DataFrame:
    """Status values in use, exactly as stored."""
    return customers.select("status").distinct()


def plan_mix_by_status(customers: DataFrame) -> DataFrame:
    """Customers and monthly amounts per (plan_name, status)."""
    return customers.groupBy("plan_name", "status").agg(
        F.count(F.lit(1)).alias("customers"), _d28(sum0("monthly_amount")).alias("monthly_total")
    )

