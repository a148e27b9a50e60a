"""A small hand-computed example: five customers, seven bills, four ledger lines, three expenses.

The figures below were worked out by hand from the definitions; they separate
the different revenue, ARPU and unpaid definitions the jobs use.
"""

import datetime as dt
from decimal import Decimal

import pytest

from subledger import schemas
from subledger.operators import (
    billing, maintenance, metrics, outreach, receivables, reports, subscribers, validation,
)

AS_OF = "2024-03-15 10:00:00"
D = Decimal


def ts(s):
    return dt.datetime.fromisoformat(s)


def day(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def tables(spark):
    customers = spark.createDataFrame(
        [
            (1, "Asha", "9876543210", None, None, None, D("500.00"), "ACTIVE"),
            (2, "Ravi", "9123456789", None, None, None, D("700.00"), "ACTIVE"),
            (3, "Asha", "7000000003", None, None, None, D("1000.00"), "ACTIVE"),
            (4, "bina", "9876543210", None, None, None, D("500.00"), "SUSPENDED"),
            (5, "Zoya", "7000000005", None, None, None, D("2700.00"), "ACTIVE"),
        ],
        schemas.CUSTOMERS,
    )

    def bill(i, c, month, amount, due, status, method=None, paid=None, receipt=None):
        created = ts(month + "-01 00:00:00")
        return (i, c, month, D(amount), day(due), status, method, paid and ts(paid), created, 0, None,
                D("0"), D("0"), receipt)

    bills = spark.createDataFrame(
        [
            bill(1, 1, "2024-01", "500", "2024-01-10", "PAID", "Cash", "2024-02-02 09:00:00", "R1"),
            bill(2, 1, "2024-03", "500.50", "2024-03-10", "PAID", "UPI", "2024-03-15 09:30:00", "R2"),
            bill(3, 2, "2024-02", "700", "2024-03-14", "UNPAID"),
            bill(4, 2, "2024-03", "650", "2024-03-15", "UNPAID"),
            bill(5, 3, "2024-02", "1000", "2024-03-17", "UNPAID"),
            bill(6, 3, "2024-03", "1000", "2024-03-18", "UNPAID"),
            bill(7, 99, "2024-03", "300", "2024-03-10", "PAID", "Cash", "2024-03-05 12:00:00", "R7"),
        ],
        schemas.BILLS,
    )

    def tx(i, bill_id, amount, paid, customer, method):
        p = paid and ts(paid)
        return (i, "INCOME", "Bill Payment", D(amount), f"Bill #{bill_id} Payment", p, bill_id, p, p, customer, method)

    ledger = spark.createDataFrame(
        [
            tx(1, 1, "500", "2024-02-02 09:00:00", "Asha", "Cash"),
            tx(2, 7, "300", "2024-03-05 12:00:00", "Unknown", "Cash"),
            tx(3, 2, "500.50", "2024-03-15 09:30:00", "Asha", "UPI"),
            # Delivered twice by the extract: counts once.
            tx(3, 2, "500.50", "2024-03-15 09:30:00", "Asha", "UPI"),
            tx(4, None, "50", None, None, None),
        ],
        schemas.LEDGER,
    )
    expenses = spark.createDataFrame(
        [
            (1, "Rent", None, D("200"), "Cash", day("2024-01-20"), ts("2024-01-20 00:00:00")),
            (2, "Rent", None, D("200"), "Cash", day("2024-03-01"), ts("2024-03-01 00:00:00")),
            (3, "rent", None, D("100"), "Cash", day("2024-03-15"), ts("2024-03-15 00:00:00")),
        ],
        schemas.EXPENSES,
    )
    return customers, bills, ledger, expenses


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dashboard(tables):
    customers, bills, ledger, _ = tables
    assert rows(metrics.dashboard_kpis(customers, bills, ledger, AS_OF)) == [(5, 2, 4, D("1000.50"), D("200.12"))]


def test_status_counts(tables):
    customers, *_ = tables
    assert sorted(rows(metrics.customer_status_counts(customers))) == [("ACTIVE", 4, 80.0), ("SUSPENDED", 1, 20.0)]


def test_paid_revenue_by_bill_month(tables):
    customers, bills, *_ = tables
    assert rows(metrics.paid_revenue_by_bill_month(bills, customers)) == [("2024-01", D("500")), ("2024-03", D("500.50"))]


def test_day_and_month_profit(tables):
    _, _, ledger, expenses = tables
    assert rows(metrics.day_profit(ledger, expenses, AS_OF)) == [(day("2024-03-15"), D("500.50"), D("100"), D("400.50"))]
    assert rows(metrics.month_profit(ledger, expenses, "2024-03")) == [("2024-03", D("800.50"), D("300"), D("500.50"))]


def test_monthly_profit_trend(tables):
    _, _, ledger, expenses = tables
    assert rows(metrics.monthly_profit_trend(ledger, expenses)) == [
        ("2024-01", D("0"), D("200"), D("-200")),
        ("2024-02", D("500"), D("0"), D("500")),
        ("2024-03", D("800.50"), D("300"), D("500.50")),
    ]


def test_expenses_by_category(tables):
    *_, expenses = tables
    assert sorted(rows(metrics.expenses_by_category(expenses))) == [("Rent", D("400"), 80.0), ("rent", D("100"), 20.0)]


def test_payments_by_method(tables):
    _, _, ledger, _ = tables
    got = {r[0]: r[1] for r in rows(metrics.payments_by_method(ledger))}
    assert got == {"Cash": D("800"), "UPI": D("500.50"), None: D("50")}
    ranged = {r[0]: r[1] for r in rows(metrics.payments_by_method(ledger, "2024-03-01", "2024-03-15"))}
    assert ranged == {"Cash": D("300"), "UPI": D("500.50")}


def test_arpu(tables):
    customers, _, ledger, _ = tables
    assert rows(metrics.arpu_trend(ledger, customers)) == [("2024-02", 125.0), ("2024-03", 200.125)]
    assert rows(metrics.month_arpu(ledger, customers, AS_OF)) == [("2024-03", D("800.50"), 4, D("200.12"))]


def test_month_summary(tables):
    customers, bills, _, expenses = tables
    values = [r[2] for r in rows(reports.month_summary(customers, bills, expenses, "2024-03"))]
    assert values == [D(v) for v in ("5", "3", "4", "800.50", "300", "500.50", "160.10")]


def test_register_order_and_income_detail(tables):
    customers, bills, *_ = tables
    assert [r[0] for r in rows(receivables.bill_register(bills, customers))] == [6, 4, 2, 5, 3, 1]
    detail = rows(reports.detail_with_total(reports.month_income_detail(bills, customers, "2024-03")))
    assert [r[0] for r in detail] == ["2", None]
    assert detail[-1][2] == "TOTAL" and detail[-1][3] == D("500.50")


def test_due_tags(tables):
    customers, bills, *_ = tables
    tags = dict((r[0], r[1]) for r in rows(receivables.bill_due_tags(bills, customers, AS_OF)))
    assert tags == {1: "paid", 2: "paid", 3: "overdue", 4: "due_soon", 5: "due_soon", 6: "unpaid"}


def test_directory_and_phones(spark, tables):
    customers, *_ = tables
    assert [r[0] for r in rows(subscribers.customer_directory(customers))] == [1, 3, 2, 5, 4]
    phones = dict((r[0], r[2]) for r in rows(outreach.normalize_phones(customers)))
    assert phones[2] == "919123456789"
    legacy = dict((r[0], r[2]) for r in rows(outreach.normalize_phones(customers, "startswith")))
    assert legacy[2] == "9123456789"
    adds = spark.createDataFrame(
        [(1, ts(AS_OF), "add", None, "New", "9876543210", None, None, None, "500", None)], schemas.CUSTOMER_REQUESTS
    )
    assert sorted(r[2] for r in rows(subscribers.duplicate_phones(customers, adds))) == ["Asha", "bina"]


def test_reminder_phone_found_by_customer_id(tables):
    customers, bills, *_ = tables
    out = {r[0]: r for r in rows(outreach.reminder_outbox(bills, customers))}
    assert out[5][2] == "917000000003" and out[5][3] is None
    assert out[5][5].startswith("https://wa.me/917000000003?text=Dear%20Asha")


def test_delete_refused_while_billed(spark, tables):
    customers, bills, *_ = tables
    reqs = spark.createDataFrame(
        [(1, ts(AS_OF), "delete", 1) + (None,) * 7, (2, ts(AS_OF), "delete", 4) + (None,) * 7],
        schemas.CUSTOMER_REQUESTS,
    )
    outcomes, new = maintenance.customer_maintenance(customers, reqs, bills)
    assert sorted((r[0], r[2]) for r in rows(outcomes)) == [(1, "refused"), (2, "deleted")]
    assert sorted(r[0] for r in rows(new)) == [1, 2, 3, 5]


def test_billing_run(tables):
    customers, bills, *_ = tables
    outcomes, new = billing.billing_run(customers, bills, AS_OF, "2024-03-25")
    assert sorted(rows(outcomes)) == [(1, "locked"), (2, "updated"), (3, "updated"), (5, "inserted")]
    by_id = {r["id"]: r for r in new.collect()}
    assert by_id[2]["amount"] == D("500.50") and by_id[2]["due_date"] == day("2024-03-10")
    assert by_id[4]["amount"] == D("700") and by_id[4]["due_date"] == day("2024-03-25")
    assert by_id[8]["customer_id"] == 5 and by_id[8]["amount"] == D("2700") and by_id[8]["status"] == "UNPAID"
    again, _ = billing.billing_run(customers, new, AS_OF, "2024-03-25")
    assert "inserted" not in {r[1] for r in rows(again)}


def test_settlement(spark, tables):
    customers, bills, ledger, _ = tables
    reqs = spark.createDataFrame(
        [
            (1, ts(AS_OF), "settle", 3, "Cash", "RX1", None, None),
            (2, ts(AS_OF), "settle", 3, "Cash", "RX2", None, None),
            (3, ts(AS_OF), "settle", 2, "UPI", "RX3", None, None),
            (4, ts(AS_OF), "settle", 42, "UPI", "RX4", None, None),
        ],
        schemas.PAYMENT_REQUESTS,
    )
    outcomes, new_bills, posted = billing.settle_bills(bills, customers, reqs, ledger, AS_OF)
    assert sorted(rows(outcomes)) == [
        (1, 3, "settled", None), (2, 3, "refused", "Bill already paid"),
        (3, 2, "refused", "Bill already paid"), (4, 42, "not_found", None),
    ]
    (line,) = posted.collect()
    assert (line["id"], line["amount"], line["customer"], line["note"]) == (5, D("700"), "Ravi", "Bill #3 Payment")
    assert {r["id"]: r["status"] for r in new_bills.collect()}[3] == "PAID"
    # Settling the same batch again changes nothing further.
    again, _, more = billing.settle_bills(new_bills, customers, reqs, ledger.unionByName(posted), AS_OF)
    assert more.count() == 0 and "settled" not in {r[2] for r in rows(again)}


def test_reminders_last_request_wins(spark, tables):
    _, bills, *_ = tables
    reqs = spark.createDataFrame(
        [(1, ts(AS_OF), 3, "2024-03-15"), (2, ts(AS_OF), 3, "2024-03-12")], schemas.REMINDER_REQUESTS
    )
    assert rows(outreach.track_reminders(bills, reqs)) == [(3, 2, day("2024-03-12"))]


def test_plan_pricing_with_typed_amounts(spark):
    customers = spark.createDataFrame(
        [
            (1, "A", "9000000001", None, None, "30 Mbps - 1 Month", D("450.00"), "ACTIVE"),
            (2, "B", "9000000002", None, None, "Gold", D("999.00"), "ACTIVE"),
            (3, "C", "9000000003", None, None, "50 Mbps - 1 Month", None, "ACTIVE"),
            (4, "D", "9000000004", None, None, None, D("10.00"), "ACTIVE"),
        ],
        schemas.CUSTOMERS,
    )
    plans = spark.createDataFrame([("30 Mbps - 1 Month", D("500")), ("50 Mbps - 1 Month", D("700"))], schemas.PLANS)
    got = {r["id"]: (r["monthly_amount"], r["known_plan"]) for r in subscribers.plan_pricing(customers, plans).collect()}
    assert got == {1: (D("500"), True), 2: (D("999"), False), 3: (D("700"), True), 4: (D("10"), False)}
    typed = spark.createDataFrame([(3, D("650.00"))], "id bigint, monthly_amount decimal(18,2)")
    got = {r["id"]: r["monthly_amount"] for r in subscribers.plan_pricing(customers, plans, typed).collect()}
    assert got[3] == D("650") and got[1] == D("500")


def test_strict_quarantine_keeps_failing_requests_whole(spark):
    # Made-up form submissions: one valid, one with a phone that has a trailing newline.
    reqs = spark.createDataFrame(
        [
            (1, ts(AS_OF), "add", None, " Asha ", " 9876543210 ", "a@b.co", None, None, " 500 ", None),
            (2, ts(AS_OF), "add", None, "Ravi", "98765\n", None, None, None, "5", None),
            (3, ts(AS_OF), "delete", 4, None, None, None, None, None, None, None),
        ],
        schemas.CUSTOMER_REQUESTS,
    )
    assert sorted(rows(validation.validate_customers_strict(reqs))) == [(1, None), (2, "Phone must be exactly 10 digits")]
    held = validation.quarantine_customers_strict(reqs).collect()
    assert [(r["seq"], r["name"], r["error"]) for r in held] == [(2, "Ravi", "Phone must be exactly 10 digits")]
