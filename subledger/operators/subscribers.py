"""Subscriber reads: lookups, search, the directory, plan pricing and shared phones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_text
from ..schemas import CUSTOMERS, MONEY

CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]


def customer_lookup(customers: DataFrame, customer_requests: DataFrame) -> DataFrame:
    """Full records of every existing customer named by a request id (each id once)."""
    ids = customer_requests.where(F.col("id").isNotNull()).select("id").distinct()
    return customers.join(ids, "id", "left_semi").select(*CUSTOMER_COLUMNS)


def customer_search(customers: DataFrame, q: str = "") -> DataFrame:
    """Customers whose lower-cased name or phone contains the stripped, lower-cased query.

    A plain substring test (no LIKE), so % and _ are literal. An empty query keeps everyone.
    """
    needle = F.lower(strip_text(F.lit(q)))
    hit = F.coalesce(F.lower("name").contains(needle), F.lit(False)) | F.coalesce(
        F.lower("phone").contains(needle), F.lit(False)
    )
    return customers.where((needle == "") | hit).select(*CUSTOMER_COLUMNS)


def billable_customers(customers: DataFrame) -> DataFrame:
    """id and monthly_amount of customers whose status is exactly ACTIVE."""
    return customers.where(F.col("status") == "ACTIVE").select("id", "monthly_amount")


def customer_directory(customers: DataFrame) -> DataFrame:
    """All customers for display by name in binary order, then id; NULL text as '', NULL amount as 0."""
    text = ["name", "phone", "email", "address", "plan_name", "status"]
    cols = {c: F.coalesce(c, F.lit("")).alias(c) for c in text}
    shown = customers.select(
        "id",
        cols["name"], cols["phone"], cols["email"], cols["address"], cols["plan_name"],
        F.coalesce("monthly_amount", F.lit(0).cast(MONEY)).alias("monthly_amount"),
        cols["status"],
    )
    return shown.withColumn(
        "label", F.concat(F.col("id").cast("string"), F.lit(" - "), F.col("name"))
    ).orderBy("name", "id")


def plan_pricing(customers: DataFrame, plans: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Customers with monthly_amount set to their plan's list price when the plan is in the catalogue.

    A customer whose plan is not in the catalogue keeps the stored amount.
    `overrides` (id, monthly_amount) are amounts a user typed over the list
    price; they win where given. The catalogue is small, so Spark broadcasts it
    after checking its size (no hint is forced); overrides are joined by id.
    """
    priced = customers.join(plans.select("plan_name", F.col("price").alias("_price")), "plan_name", "left")
    known = F.col("_price").isNotNull()
    amount = F.when(known, F.col("_price")).otherwise(F.col("monthly_amount"))
    if overrides is not None:
        typed = overrides.select("id", F.col("monthly_amount").alias("_typed"), F.lit(True).alias("_has_typed"))
        priced = priced.join(typed, "id", "left")
        amount = F.when(F.col("_has_typed").isNotNull(), F.col("_typed")).otherwise(amount)
    return priced.select(
        *[amount.alias(c) if c == "monthly_amount" else F.col(c) for c in CUSTOMER_COLUMNS],
        known.alias("known_plan"),
    )


def duplicate_phones(customers: DataFrame, customer_requests: DataFrame) -> DataFrame:
    """(add request, existing customer) pairs whose phones are exactly equal. Advisory only."""
    adds = customer_requests.where((F.col("op") == "add") & F.col("phone").isNotNull()).select("seq", "phone")
    holders = customers.where(F.col("phone").isNotNull()).select(
        F.col("id").alias("customer_id"), "name", "phone"
    )
    return adds.join(holders, "phone", "inner").select("seq", "customer_id", "name")
