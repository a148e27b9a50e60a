"""Risk models learn planted patterns: held-out accuracy on small tables built by the test."""

import datetime as dt
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from subledger import schemas
from subledger.operators import risk

AS_OF = "2024-12-20 10:00:00"


def _bill(i, cid, month, status, paid_offset):
    created = dt.datetime(2024, month, 1)
    due = dt.date(2024, month, 10)
    paid = None if paid_offset is None else dt.datetime.combine(due + dt.timedelta(days=paid_offset), dt.time(9))
    return (i, cid, f"2024-{month:02d}", Decimal("500.00"), due, status, "Cash" if paid else None, paid,
            created, 0, None, Decimal("0"), Decimal("0"), None)


def test_late_payment_model_separates_late_payers(spark):
    # Even customers always pay five days late, odd customers two days early.
    rows, i = [], 0
    for cid in range(1, 61):
        for month in range(1, 12):
            i += 1
            rows.append(_bill(i, cid, month, "PAID", 5 if cid % 2 == 0 else -2))
        i += 1
        rows.append(_bill(i, cid, 12, "UNPAID", None))
    bills = spark.createDataFrame(rows, schemas.BILLS)
    customers = spark.createDataFrame(
        [(c, f"C{c}", "9000000000", None, None, None, Decimal("500"), "ACTIVE") for c in range(1, 61)],
        schemas.CUSTOMERS,
    )
    features = risk.bill_features(bills, customers)
    held_out = F.col("customer_id") % 5 == 0
    model = risk.late_payment_model(features.where(~held_out))
    scored = model.transform(features.where(held_out & F.col("late").isNotNull()).withColumn(
        "label", F.col("late").cast("double")))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    assert auc > 0.95

    # Past the due date an open bill is late for certain.
    assert {r["p_late"] for r in risk.late_payment_risk(bills, customers, AS_OF).collect()} == {1.0}
    assert risk.late_payment_risk(bills.limit(0), customers, AS_OF).count() == 0

    open_scores = risk.late_payment_risk(bills, customers, "2024-12-05 10:00:00")
    p = {r["customer_id"]: r["p_late"] for r in open_scores.collect()}
    assert len(p) == 60
    assert min(p[c] for c in p if c % 2 == 0) > max(p[c] for c in p if c % 2 == 1)


def test_churn_model_ranks_lapsed_customers_higher(spark):
    # Inactive customers stopped being billed in June and left bills open; active ones are billed to December.
    customers, rows, i = [], [], 0
    for cid in range(1, 81):
        status = "INACTIVE" if cid % 4 == 0 else "ACTIVE"
        customers.append((cid, f"C{cid}", "9000000000", None, None, None, Decimal("500"), status))
        last = 6 if status == "INACTIVE" else 12
        for month in range(1, last + 1):
            i += 1
            unpaid = status == "INACTIVE" and month > 3
            rows.append(_bill(i, cid, month, "UNPAID" if unpaid else "PAID", None if unpaid else 0))
    cust = spark.createDataFrame(customers, schemas.CUSTOMERS)
    bills = spark.createDataFrame(rows, schemas.BILLS)
    ledger = spark.createDataFrame([], schemas.LEDGER)
    features = risk.customer_features(cust, bills, ledger, AS_OF).withColumn(
        "label", (F.col("status") != "ACTIVE").cast("double"))
    held_out = F.col("customer_id") % 3 == 0
    model = risk._pipeline(risk.CHURN_FEATURES, "label").fit(features.where(~held_out))
    scored = model.transform(features.where(held_out))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    assert auc > 0.95
    out = risk.churn_risk(cust, bills, ledger, AS_OF)
    assert out.count() == 60
    assert out.where(F.col("p_churn").isNull()).count() == 0
