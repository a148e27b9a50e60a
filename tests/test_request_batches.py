"""Request batches resolved with set operations equal the same requests replayed one at a time.

Each test builds small tables and a random batch (made up for the test, with
odd rows: bad amounts, blank fields, unknown and NULL ids, repeated targets),
replays it with a plain Python loop, and compares tables and outcomes.
"""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from subledger import schemas
from subledger.operators import billing, maintenance

AS_OF = "2024-03-15 10:00:00"
NOW = dt.datetime(2024, 3, 15, 10, 0, 0)
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
AMOUNTS = ["500", " 12.345 ", "abc", "", None, "1,000", "12d", "nan", "inf", "1_000", "1e3", "-5", "1" * 20, "0.005"]
PHONES = ["9876543210", "12345", " 9876543210", "9876543210\n", "９８７６５４３２１０", None, "7000000001"]
EMAILS = [None, "", "a@b.c", "ab.c", "a@bc", "x@example.com"]
DATES = ["2024-3-5", "2024-03-05", "05/03/2024", "2026-02-30", "soon", "", None, " 2024-01-01"]


def money(text):
    if text is None:
        return None
    t = text.strip()
    if not NUMBER.fullmatch(t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def ymd(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def customer_error(name, phone, email, amount):
    if not name:
        return "Name is required"
    if phone is None or len(phone) != 10 or not all(ch.isdecimal() for ch in phone):
        return "Phone number must be exactly 10 digits"
    if email and not ("@" in email and "." in email):
        return "Invalid email format"
    if money(amount) is None:
        return "Amount must be a number"
    return None


def replay_customers(customers, requests, billed):
    state = {c[0]: list(c) for c in customers}
    next_id = max(state)
    out = []
    for r in sorted(requests):
        seq, _, op, cid, name, phone, email, address, plan, amount, status = r
        if op in ("add", "update"):
            err = customer_error(name, phone, email, amount)
            if err:
                out.append((seq, op, "invalid", err, None if op == "add" else cid))
                continue
            values = [name, phone, email, address, plan, money(amount)]
            if op == "add":
                next_id += 1
                state[next_id] = [next_id, *values, status if status is not None else "ACTIVE"]
                out.append((seq, op, "added", None, next_id))
            elif cid in state:
                state[cid] = [cid, *values, status]
                out.append((seq, op, "updated", None, cid))
            else:
                out.append((seq, op, "not_found", None, cid))
        else:
            if cid is not None and cid in billed:
                out.append((seq, op, "refused", None, cid))
            elif cid in state:
                del state[cid]
                out.append((seq, op, "deleted", None, cid))
            else:
                out.append((seq, op, "not_found", None, cid))
    return out, sorted(tuple(v) for v in state.values())


def random_customer_requests(rng, n, ids):
    reqs = []
    for seq in range(1, n + 1):
        op = rng.choice(["add", "add", "update", "update", "delete"])
        cid = None if op == "add" else rng.choice(ids + [None, 999, max(ids) + 1, max(ids) + 2])
        reqs.append((
            seq * 10 + rng.randint(0, 5), NOW, op, cid,
            rng.choice(["Asha", "", None, " ", "Ravi"]), rng.choice(PHONES), rng.choice(EMAILS),
            rng.choice([None, "Zone 1"]), rng.choice([None, "30 Mbps - 1 Month"]), rng.choice(AMOUNTS),
            rng.choice([None, "ACTIVE", "INACTIVE", "active"]),
        ))
    return reqs


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_customer_batch_equals_replay(spark, seed):
    rng = random.Random(seed)
    customers = [
        (i, f"C{i}", "9000000000", None, None, None, Decimal("500.00"), rng.choice(["ACTIVE", None]))
        for i in (1, 2, 3, 5, 8)
    ]
    billed = {2, 5, 77}
    bills = [(100 + c, c) + (None,) * 12 for c in billed]
    requests = random_customer_requests(rng, 40, [1, 2, 3, 5, 8])
    expected_out, expected_table = replay_customers(customers, requests, billed)

    outcomes, table = maintenance.customer_maintenance(
        spark.createDataFrame(customers, schemas.CUSTOMERS),
        spark.createDataFrame(requests, schemas.CUSTOMER_REQUESTS),
        spark.createDataFrame(bills, schemas.BILLS),
    )
    assert sorted(tuple(r) for r in outcomes.collect()) == sorted(expected_out)
    assert sorted(tuple(r) for r in table.collect()) == expected_table


def replay_expenses(expenses, requests):
    state = {e[0]: list(e) for e in expenses}
    next_id = max(state)
    out = []
    for r in sorted(requests):
        seq, _, op, eid, category, description, amount, method, date_text = r
        if op in ("add", "update"):
            if not category or not amount:
                out.append((seq, op, "invalid", "Category & Amount required", None if op == "add" else eid))
                continue
            if money(amount) is None:
                out.append((seq, op, "invalid", "Invalid amount", None if op == "add" else eid))
                continue
            if op == "add":
                next_id += 1
                when = NOW.date() if not date_text else ymd(date_text)
                state[next_id] = [next_id, category, description, money(amount), method, when, NOW]
                out.append((seq, op, "added", None, next_id))
            elif eid in state:
                created = state[eid][6]
                state[eid] = [eid, category, description, money(amount), method, ymd(date_text), created]
                out.append((seq, op, "updated", None, eid))
            else:
                out.append((seq, op, "not_found", None, eid))
        elif eid in state:
            del state[eid]
            out.append((seq, op, "deleted", None, eid))
        else:
            out.append((seq, op, "not_found", None, eid))
    return out, sorted(tuple(v) for v in state.values())


@pytest.mark.parametrize("seed", [4, 5])
def test_expense_batch_equals_replay(spark, seed):
    rng = random.Random(seed)
    expenses = [
        (i, "Rent", None, Decimal("100.00"), "Cash", dt.date(2024, 1, i), dt.datetime(2024, 1, i)) for i in (1, 2, 4, 9)
    ]
    requests = []
    for seq in range(1, 31):
        op = rng.choice(["add", "add", "update", "delete"])
        eid = None if op == "add" else rng.choice([1, 2, 4, 9, 10, 11, None, 50])
        requests.append((
            seq, NOW, op, eid, rng.choice(["Rent", "", None, " rent"]), rng.choice([None, "x"]),
            rng.choice(AMOUNTS), rng.choice(["cash", None]), rng.choice(DATES),
        ))
    expected_out, expected_table = replay_expenses(expenses, requests)
    outcomes, table = maintenance.expense_maintenance(
        spark.createDataFrame(expenses, schemas.EXPENSES),
        spark.createDataFrame(requests, schemas.EXPENSE_REQUESTS),
        AS_OF,
    )
    assert sorted(tuple(r) for r in outcomes.collect()) == sorted(expected_out)
    assert sorted(tuple(r) for r in table.collect()) == expected_table


def replay_bills(bills, requests):
    state = {b[0]: list(b) for b in bills}
    next_id = max(state)
    month = NOW.strftime("%Y-%m")
    out = []
    for r in sorted(requests):
        seq, _, op, cid, bid, amount, due = r
        if op == "create":
            if cid is None or cid == 0 or not amount or not due:
                out.append((seq, op, "invalid", "Select customer, enter amount & due date", None))
                continue
        elif not amount or not due:
            out.append((seq, op, "invalid", "Amount and Due Date required", None))
            continue
        if money(amount) is None:
            out.append((seq, op, "invalid", "Amount must be a number", None))
            continue
        if op == "create":
            mine = [b for b in state.values() if b[1] == cid and b[2] == month]
            if not mine:
                next_id += 1
                state[next_id] = [next_id, cid, month, money(amount), ymd(due), "UNPAID", None, None, NOW, 0, None,
                                  Decimal("0.00"), Decimal("0.00"), None]
                out.append((seq, op, "inserted", None, next_id))
                continue
            changed = [b for b in mine if b[5] != "PAID"]
            for b in changed:
                b[3], b[4] = money(amount), ymd(due)
            out.append((seq, op, "updated" if changed else "locked", None, min(b[0] for b in changed) if changed else None))
        else:
            if bid is None or bid not in state:
                out.append((seq, op, "not_found", None, None))
            elif state[bid][5] != "UNPAID":
                out.append((seq, op, "refused", None, None))
            else:
                state[bid][3], state[bid][4] = money(amount), ymd(due)
                out.append((seq, op, "updated", None, bid))
    return out, sorted(tuple(v) for v in state.values())


@pytest.mark.parametrize("seed", [6, 7])
def test_bill_batch_equals_replay(spark, seed):
    rng = random.Random(seed)

    def bill(i, cid, month, status):
        return (i, cid, month, Decimal("500.00"), dt.date(2024, 3, 10), status, None, None,
                dt.datetime(2024, 3, 1), 0, None, Decimal("0.00"), Decimal("0.00"), None)

    # Customer 7 is a reseller with several bills this month, one already paid.
    bills = [
        bill(1, 1, "2024-03", "PAID"), bill(2, 2, "2024-03", "UNPAID"), bill(3, 2, "2024-02", "UNPAID"),
        bill(4, 3, "2024-03", None), bill(5, 7, "2024-03", "PAID"), bill(6, 7, "2024-03", "UNPAID"),
        bill(7, 7, "2024-03", "paid"), bill(8, None, "2024-03", "UNPAID"),
    ]
    requests = []
    for seq in range(1, 36):
        op = rng.choice(["create", "create", "edit"])
        requests.append((
            seq, NOW, op, rng.choice([1, 2, 3, 4, 7, 0, None, 9]), rng.choice([1, 2, 3, 4, 6, 7, 9, 10, None]),
            rng.choice(["700", "", None, "abc", "1e2", " 5 "]), rng.choice(DATES),
        ))
    expected_out, expected_table = replay_bills(bills, requests)
    outcomes, table = billing.bill_maintenance(
        spark.createDataFrame(bills, schemas.BILLS), spark.createDataFrame(requests, schemas.BILL_REQUESTS), AS_OF
    )
    assert sorted(tuple(r) for r in outcomes.collect()) == sorted(expected_out)
    assert sorted(tuple(r) for r in table.collect()) == expected_table
