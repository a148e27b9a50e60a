"""Estimated figures stay within their stated error; documents carry the right lines."""

import math
import os

import pytest
from pyspark.sql import functions as F
from subledger.operators import metrics, outreach
from subledger.plans import jobs
from subledger.sources import vintages
from subledger.sources.tables import read_table


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    bills = read_table(spark, sf001, "bills")
    got = {r[0]: r[1:] for r in metrics.approx_bill_amount_quantiles(bills).collect()}
    amounts = {}
    for month, amount in bills.where(F.col("bill_month").isNotNull() & F.col("amount").isNotNull()).select(
        "bill_month", "amount"
    ).collect():
        amounts.setdefault(month, []).append(amount)
    assert got.keys() == amounts.keys()
    for month, values in amounts.items():
        values.sort()
        n = len(values)
        for q, estimate in zip((0.5, 0.9, 0.99), got[month]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert ranks, (month, q)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (month, q)


def test_invoice_body(spark, sf0001):
    bills, customers = read_table(spark, sf0001, "bills"), read_table(spark, sf0001, "customers")
    docs = outreach.invoice_documents(bills, customers, "2026-12-20 10:00:00", brand="Test Brand")
    paid = (
        bills.where(F.col("status") == "PAID").join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
        .orderBy("id").first()
    )
    body = docs.where(F.col("bill_id") == paid["id"]).first()["body"].split("\n")
    assert body[0] == "Test Brand" and body[1] == "Internet Service Provider"
    assert body[2] == f"Bill ID: {paid['id']}" and body[5] == "Status: PAID"
    assert body[8].startswith("Paid Via: ") and body[9].startswith("Paid On: ")
    assert body[-1] == "Generated on 2026-12-20 10:00"
    unpaid = bills.where(F.col("status") == "UNPAID").join(
        customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi").first()
    lines = docs.where(F.col("bill_id") == unpaid["id"]).first()["body"].split("\n")
    assert len(lines) == 10 and not any(line.startswith("Paid") for line in lines)
    assert docs.count() == bills.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi").count()


def test_startup_refresh_refuses_a_second_snapshot(spark, sf0001, work):
    first = jobs.startup_refresh(spark, sf0001, work=work).collect()
    customers, legacy_c, bills, legacy_b, ledger = (
        read_table(spark, sf0001, n)
        for n in ("customers", "legacy_customers", "bills", "legacy_bills", "ledger_entries")
    )
    expected = metrics.dashboard_kpis(
        vintages.conform_customer_vintages(customers, legacy_c),
        vintages.conform_bill_vintages(bills, legacy_b).drop("rejected"),
        ledger,
        "2026-12-20 10:00:00",
    ).collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in expected]
    with pytest.raises(Exception):
        jobs.startup_refresh(spark, sf0001, work=work)
