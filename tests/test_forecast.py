"""The income forecast learns when bills are paid, and comes near the income that followed."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from subledger import schemas
from subledger.operators import forecast, metrics
from subledger.sources.tables import read_table


def tables(spark):
    """One customer who pays 500 a month after each bill, and 120 of other income a year."""
    bills, ledger = [], []
    for i in range(24):
        month, paid = dt.datetime(2023 + i // 12, i % 12 + 1, 1), dt.datetime(2023 + (i + 1) // 12, (i + 1) % 12 + 1, 5)
        done = i < 23
        bills.append((i, 1, f"{month:%Y-%m}", Decimal(500), month.date(), "PAID" if done else "UNPAID", None,
                      paid if done else None, month, 0, None, Decimal(0), Decimal(0), None))
        if done:
            ledger.append((i, "INCOME", "Bill Payment", Decimal(500), None, paid, i, paid, paid, "A", None))
    once = dt.datetime(2024, 6, 1)
    ledger += [(99, "INCOME", "Installation", Decimal(120), None, once, None, once, once, "A", None)] * 2
    customers = [(1, "A", None, None, None, None, Decimal(500), "ACTIVE")]
    return (spark.createDataFrame(ledger, schemas.LEDGER), spark.createDataFrame(bills, schemas.BILLS),
            spark.createDataFrame(customers, schemas.CUSTOMERS))


def test_forecast_follows_how_bills_were_paid(spark):
    rows = forecast.income_forecast(*tables(spark), "2024-12-20 10:00:00", horizon=3).collect()
    assert [tuple(r) for r in rows] == [
        ("2025-01", Decimal(500), Decimal(0), Decimal(10), Decimal(510)),
        ("2025-02", Decimal(0), Decimal(500), Decimal(10), Decimal(510)),
        ("2025-03", Decimal(0), Decimal(500), Decimal(10), Decimal(510)),
    ]


def test_forecast_of_empty_tables_is_zero(spark):
    rows = forecast.income_forecast(*(t.limit(0) for t in tables(spark)), "2024-12-20 10:00:00").collect()
    assert [r["income"] for r in rows] == [Decimal(0)] * forecast.HORIZON


def test_forecast_comes_near_the_income_that_followed(spark, sf001):
    ledger, bills, customers = (read_table(spark, sf001, t) for t in ("ledger_entries", "bills", "customers"))
    got = forecast.income_forecast(ledger, bills, customers, "2025-12-31 23:00:00", horizon=3)
    both = got.join(metrics.income_by_month(ledger).select("month", F.col("income").alias("actual")), "month").collect()
    assert len(both) == 3
    for r in both:
        assert abs(r["income"] - r["actual"]) < r["actual"] / 4, r
