"""All request logs applied together equal a replay of the same requests one at a time.

Tables and requests are made up for the test: few ids, so that requests depend on
each other across logs, and odd values among them.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest

from stored_rows import assert_same_rows
from subledger import schemas
from subledger.operators.request_logs import LOGS, apply_request_logs
from test_request_batches import AMOUNTS, DATES, PHONES, customer_error, money, ymd

START = dt.datetime(2024, 1, 30, 9)
TABLES = ("customers", "bills", "expenses", "ledger_entries")


class Replay:
    """The books as plain dictionaries, changed by one request after another."""

    def __init__(self, tables):
        self.rows = {name: {r[0]: dict(zip(schemas.TABLES[name].names, r)) for r in tables[name]} for name in TABLES}
        self.last = {name: max(self.rows[name], default=0) for name in TABLES}

    def insert(self, table, **values):
        self.last[table] += 1
        self.rows[table][self.last[table]] = dict.fromkeys(schemas.TABLES[table].names) | values | {"id": self.last[table]}
        return self.last[table]

    def customer(self, r):
        error = r["op"] != "delete" and customer_error(r["name"], r["phone"], r["email"], r["amount"])
        if error:
            return "invalid", error, None
        values = {k: r[k] for k in ("name", "phone", "email", "address", "plan_name", "status")} | {"monthly_amount": money(r["amount"])}
        if r["op"] == "add":
            return "added", None, self.insert("customers", **values | {"status": r["status"] or "ACTIVE"})
        if r["op"] == "delete" and r["id"] is not None and any(b["customer_id"] == r["id"] for b in self.rows["bills"].values()):
            return "refused", None, None
        if r["id"] not in self.rows["customers"]:
            return "not_found", None, None
        if r["op"] == "delete":
            del self.rows["customers"][r["id"]]
            return "deleted", None, None
        self.rows["customers"][r["id"]].update(values)
        return "updated", None, None

    def bill(self, r):
        create, new = r["op"] == "create", {"amount": money(r["amount"]), "due_date": ymd(r["due_date"])}
        if create and not (r["customer_id"] and r["amount"] and r["due_date"]):
            return "invalid", "Select customer, enter amount & due date", None
        if not (r["amount"] and r["due_date"]):
            return "invalid", "Amount and Due Date required", None
        if new["amount"] is None:
            return "invalid", "Amount must be a number", None
        if not create:
            bill = self.rows["bills"].get(r["bill_id"])
            if bill and bill["status"] == "UNPAID":
                bill.update(new)
            return ("not_found" if not bill else "updated" if bill["status"] == "UNPAID" else "refused"), None, None
        month = r["requested_at"].strftime("%Y-%m")
        held = [b for b in self.rows["bills"].values() if (b["customer_id"], b["bill_month"]) == (r["customer_id"], month)]
        if not held:
            return "inserted", None, self.insert(
                "bills", customer_id=r["customer_id"], bill_month=month, status="UNPAID", created_at=r["requested_at"], reminder_count=0,
                tax=Decimal(0), discount=Decimal(0), **new,
            )
        unlocked = [b.update(new) for b in held if b["status"] != "PAID"]
        return ("updated" if unlocked else "locked"), None, None

    def payment(self, r):
        if r["kind"] == "post":
            self.line(r, money(r["amount"]), r["customer"])
            return "posted", None, None
        bill = self.rows["bills"].get(r["bill_id"])
        if r["bill_id"] is None:
            return "invalid", "Select a bill", None
        if not bill:
            return "not_found", None, None
        if (bill["status"] or "").upper() == "PAID":
            return "refused", "Bill already paid", None
        if not (r["receipt_no"] or "").strip():
            return "invalid", "Receipt number required", None
        bill.update(status="PAID", payment_method=r["payment_method"], receipt_no=r["receipt_no"].strip(), payment_date=r["requested_at"])
        self.line(r, bill["amount"], self.rows["customers"].get(bill["customer_id"], {}).get("name") or "Unknown")
        return "settled", None, None

    def line(self, r, amount, customer):
        moment = dict.fromkeys(("date", "payment_date", "created_at"), r["requested_at"])
        self.insert("ledger_entries", type="INCOME", category="Bill Payment", amount=amount, note=f"Bill #{r['bill_id']} Payment",
                    bill_id=r["bill_id"], customer=customer, payment_method=r["payment_method"], **moment)

    def reminder(self, r):
        bill = self.rows["bills"].get(r["bill_id"])
        if bill:
            bill.update(reminder_count=(bill["reminder_count"] or 0) + 1, last_reminder_date=ymd(r["reminder_date"]))
        return ("recorded" if bill else "not_found"), None, None

    def expense(self, r):
        if r["op"] != "delete" and not (r["category"] and r["amount"]):
            return "invalid", "Category & Amount required", None
        if r["op"] != "delete" and money(r["amount"]) is None:
            return "invalid", "Invalid amount", None
        values = {k: r[k] for k in ("category", "description", "payment_method")} | {"amount": money(r["amount"]), "expense_date": ymd(r["expense_date"])}
        if r["op"] == "add":
            day = values["expense_date"] if r["expense_date"] else r["requested_at"].date()
            return "added", None, self.insert("expenses", **values | {"expense_date": day, "created_at": r["requested_at"]})
        if r["id"] not in self.rows["expenses"]:
            return "not_found", None, None
        if r["op"] == "delete":
            del self.rows["expenses"][r["id"]]
            return "deleted", None, None
        self.rows["expenses"][r["id"]].update(values)
        return "updated", None, None


def made_up(seed, size=150):
    """Tables and logs with few ids; requests of all logs interleave, some at the same second."""
    rng = random.Random(seed)
    pick, moment = rng.choice, lambda: START + dt.timedelta(minutes=40 * rng.randrange(size))
    customers = [(i, f"C{i}", "9876543210", None, None, None, Decimal(5), "ACTIVE") for i in range(1, 9)]
    bills = [
        (i, pick([*range(1, 7), 50, None]), pick(["2024-01", "2024-02", None]), Decimal(i), None, pick(["PAID", "UNPAID", "UNPAID", "paid", None]),
         None, None, START, pick([None, 2]), None, None, None, None) for i in range(1, 16)
    ]
    expenses = [(i, "Rent", None, Decimal(i), None, None, START) for i in range(1, 6)]
    ledger = [(7, "INCOME", "Other", Decimal(1), None, START, None, None, None, None, None)]
    amount = lambda: pick(["500", "7.5", "12"] + AMOUNTS)
    logs = {
        "customer": lambda: (pick(["add", "update", "update", "delete"]), pick([*range(1, 14), None]), pick(["Ann", "Bo", "Cy", ""]),
                             pick(PHONES[:1] * 5 + PHONES), None, None, None, pick(["5", "x"]), pick(["ACTIVE", None])),
        "bill": lambda: (pick(["create", "edit"]), pick([*range(1, 14), 0, None]), pick([*range(1, 26), None]), amount(), pick(["2024-3-5"] * 3 + DATES)),
        "payment": lambda: (pick(["settle", "settle", "post"]), pick([*range(1, 26), None]), pick(["Cash", None]), pick([" R1 ", "R2", " ", None]), "P", amount()),
        "reminder": lambda: (pick([*range(1, 26), None]), pick(DATES)),
        "expense": lambda: (pick(["add", "update", "delete"]), pick([*range(1, 12), None]), pick(["Rent", "Food", ""]), None, amount(), "Cash", pick(DATES)),
    }
    return dict(zip(TABLES, (customers, bills, expenses, ledger))), {n: [(i, moment(), *row()) for i in range(size)] for n, row in logs.items()}


def run(spark, tables, logs, last):
    frame = lambda rows, name: spark.createDataFrame(rows, schemas.TABLES[name])
    applied = apply_request_logs(
        {n: frame(logs[n], f"{n}_requests") for n in LOGS}, *(frame(tables[n], n) for n in ("customers", "bills", "expenses")), last
    )
    rows = {
        "customers": applied.customers, "bills": applied.bills, "expenses": applied.expenses, "ledger_entries": applied.ledger_lines,
    }
    rows = {n: [tuple(r) for r in df.select(*schemas.TABLES[n].names).collect()] for n, df in rows.items()}
    return [tuple(r) for r in applied.outcomes.collect()], rows | {"ledger_entries": tables["ledger_entries"] + rows["ledger_entries"]}


@pytest.mark.parametrize("seed", range(3))
def test_logs_equal_a_replay_in_one_or_two_runs(spark, seed):
    tables, logs = made_up(seed)
    replay, expected, halves = Replay(tables), [], ({n: [] for n in LOGS}, {n: [] for n in LOGS})
    order = sorted((r[1], LOGS.index(n), r[0], n, r) for n in LOGS for r in logs[n])
    last = dict(replay.last)
    for i, (*_, seq, name, r) in enumerate(order):
        if i == len(order) // 2:
            last_after_half = dict(replay.last)
        expected.append((name, seq, *getattr(replay, name)(dict(zip(schemas.TABLES[f"{name}_requests"].names, r)))))
        halves[i >= len(order) // 2][name].append(r)
    final = {n: [tuple(r.values()) for r in replay.rows[n].values()] for n in TABLES}

    outcomes, new = run(spark, tables, logs, last)
    assert_same_rows(outcomes, expected)
    for name in TABLES:
        assert_same_rows(new[name], final[name])

    first, between = run(spark, tables, halves[0], last)
    second, after = run(spark, between, halves[1], last_after_half)
    assert_same_rows(first + second, expected)
    for name in TABLES:
        assert_same_rows(after[name], final[name])


def test_no_requests_change_nothing(spark):
    tables, _ = made_up(5)
    outcomes, new = run(spark, tables, {n: [] for n in LOGS}, dict.fromkeys(TABLES, 99))
    assert outcomes == []
    for name in TABLES:
        assert_same_rows(new[name], tables[name])
