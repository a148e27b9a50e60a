"""Unusual postings are found among ordinary ones, on rows made up for the test."""

from decimal import Decimal

from subledger import schemas
from subledger.operators import anomalies, risk


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def entry(i, amount, customer="Asha", bill_id=None, category="Bill Payment"):
    return {"id": i, "type": "INCOME", "category": category, "amount": amount and Decimal(amount), "customer": customer,
            "payment_method": "Cash", "bill_id": bill_id}


def test_unusual_postings_are_found_and_others_left_alone(spark):
    ledger = [entry(i, 500 + i % 3, bill_id=i) for i in range(1, 21)]
    ledger += [entry(100 + i, 5000, " Big Reseller") for i in range(20)]
    ledger += [
        entry(200, 5000), entry(201, 500, "BIG RESELLER"), entry(202, -500), entry(203, None), entry(204, 501, bill_id=1),
        entry(205, 700, "New", bill_id=50), entry(206, 900000, "New"), entry(207, 3, category="Rare"), entry(200, 5000),
    ]
    bills = [{"id": i, "amount": Decimal(500 + i % 3)} for i in range(1, 21)] + [{"id": 50, "amount": Decimal(70)}]
    expenses = [{"id": i, "category": "Rent", "amount": Decimal(9000)} for i in range(-10, 10)]
    expenses += [{"id": 10, "category": " rent", "amount": Decimal(90000)}, {"id": 11}]
    made = table(spark, schemas.LEDGER, ledger), table(spark, schemas.EXPENSES, expenses), table(spark, schemas.BILLS, bills)
    got = anomalies.unusual_postings(*made).collect()
    assert {(r["source"], r["id"]): r["reasons"] for r in got} == {
        ("ledger_entries", 200): ["amount"], ("ledger_entries", 201): ["amount"], ("ledger_entries", 202): ["not positive"],
        ("ledger_entries", 204): ["posted again"], ("ledger_entries", 205): ["not as billed"], ("ledger_entries", 206): ["amount"],
        ("expenses", 10): ["amount"],
    }
    by_id = {r["id"]: r for r in got}
    assert len(by_id) == len(got)
    assert (by_id[200]["compared_with"], by_id[206]["compared_with"], by_id[10]["compared_with"]) == ("payer", "method", "kind")
    assert 499 < by_id[200]["usual_amount"] < 503
    assert anomalies.unusual_postings(*(t.limit(0) for t in made)).collect() == []


def test_postings_of_one_kind_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(anomalies, "MANY", 15, raising=False)
    names = "autoBroadcastJoinThreshold", "adaptive.autoBroadcastJoinThreshold", "adaptive.coalescePartitions.enabled"
    old = {f"spark.sql.{n}": spark.conf.get(f"spark.sql.{n}", None) for n in names}
    for name, value in zip(old, ("-1", "-1", "false")):
        spark.conf.set(name, value)
    try:
        ledger = table(spark, schemas.LEDGER, [entry(i, 500, f"Payer {i}", bill_id=i) for i in range(400)])
        bills = table(spark, schemas.BILLS, [{"id": i, "amount": Decimal(70)} for i in range(400)])
        got = anomalies.unusual_postings(ledger, table(spark, schemas.EXPENSES, []), bills)
        tasks = [len(rows) for rows in got.rdd.glom().collect()]
    finally:
        for name, value in old.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert sum(tasks) == 400
    assert max(tasks) < 200


def test_ledger_gives_missing_payment_dates(spark, sf0001):
    from subledger.sources.tables import read_table

    bills, ledger = read_table(spark, sf0001, "bills"), read_table(spark, sf0001, "ledger_entries")
    first = {}
    for r in ledger.where("bill_id is not null").collect():
        if day := r["payment_date"] or r["date"]:
            first[r["bill_id"]] = min(day, first.get(r["bill_id"], day))
    want = {r["id"]: r["payment_date"] or first.get(r["id"]) for r in bills.collect()}
    assert {r["id"]: r["payment_date"] for r in risk.with_posted_dates(bills, ledger).collect()} == want
