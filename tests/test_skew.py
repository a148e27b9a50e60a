"""A customer holding a third of all bills: results stay whole and the skewed join is split."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from subledger import schemas
from subledger.operators import metrics, receivables

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def skew_session(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def make_tables(spark):
    customers = [(c, f"C{c}", "9000000000", None, None, None, Decimal("500"), "ACTIVE") for c in range(1, 41)]
    bills, i = [], 0
    for c in range(1, 41):
        for _ in range(800 if c == 7 else 40):
            i += 1
            status = "PAID" if i % 3 else "UNPAID"
            bills.append((i, c, f"2026-{i % 12 + 1:02d}", Decimal("100.00"), dt.date(2026, 12, 1), status,
                          None, None, dt.datetime(2026, 1, 1), 0, None, Decimal("0"), Decimal("0"), None))
    return (spark.createDataFrame(customers, schemas.CUSTOMERS).repartition(8),
            spark.createDataFrame(bills, schemas.BILLS).repartition(8), bills)


def test_register_with_a_hot_customer(skew_session):
    customers, bills, rows = make_tables(skew_session)
    reg = receivables.register(bills, customers)
    got = reg.collect()
    assert sorted(r["id"] for r in got) == [r[0] for r in rows]
    assert sum(1 for r in got if r["name"] == "C7") == 800
    plan = reg._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan


def test_income_by_plan_drops_copies_before_the_join(skew_session):
    customers, bills, rows = make_tables(skew_session)
    paid = [(r[0], "INCOME", None, r[3], None, None, r[0], dt.datetime(2026, 3, 1), None, None, None) for r in rows]
    ledger = skew_session.createDataFrame(paid + paid[:900], schemas.LEDGER)
    income = metrics.income_by_plan_month(ledger, bills, customers)
    assert [tuple(r) for r in income.collect()] == [("2026-03", None, Decimal("100.00") * len(rows), len(rows))]
    # An exchange of its own, so that its tables are gone when the join sorts.
    assert re.search(r"hashpartitioning\(id#\d+L, bill_id#\d+L", income._jdf.queryExecution().executedPlan().toString())


def test_dashboard_with_a_hot_customer(skew_session):
    customers, bills, rows = make_tables(skew_session)
    ledger = skew_session.createDataFrame([], schemas.LEDGER)
    (kpis,) = metrics.dashboard_kpis(customers, bills, ledger, "2026-12-20 10:00:00").collect()
    paid = sum(1 for r in rows if r[5] == "PAID")
    assert (kpis[0], kpis[1], kpis[2]) == (40, paid, len(rows) - paid)
    assert kpis[3] == Decimal("100.00") * paid
