"""Contact groups equal the connected components found by a plain union-find over the same rows."""

import os
import re
from decimal import Decimal

from subledger import schemas
from subledger.operators import contacts
from subledger.sources.tables import read_table


def brute_force_groups(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_holder = {}
    for cid, phone, email in rows:
        keys = []
        digits = re.sub(r"[^0-9]", "", phone or "")
        if len(digits) >= 10:
            keys.append("p" + digits[-10:])
        e = (email or "").strip().lower()
        if e and "@" in e:
            keys.append("e" + e)
        for k in keys:
            if k in first_holder:
                a, b = find(cid), find(first_holder[k])
                parent[max(a, b)] = min(a, b)
            else:
                first_holder[k] = cid
    groups = {}
    for cid, *_ in rows:
        groups.setdefault(find(cid), []).append(cid)
    out = set()
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out.add((m, min(members), len(members)))
    return out


def test_chain_through_phone_and_email(spark):
    # Made-up customers: 1-2 share a phone (written differently), 2-3 share an e-mail, 4 is alone,
    # 5-6 share a phone with a country code, 7 has a short phone and no e-mail.
    rows = [
        (1, "A", "98765-43210", None), (2, "B", "+91 9876543210", "X@Mail.com "),
        (3, "C", "7000000003", "x@mail.com"), (4, "D", "7000000004", "d@mail.com"),
        (5, "E", "919000000005", None), (6, "F", "9000000005", ""), (7, "G", "12345", None),
    ]
    customers = spark.createDataFrame(
        [(i, n, p, e, None, None, Decimal("1"), "ACTIVE") for i, n, p, e in rows], schemas.CUSTOMERS
    )
    got = {tuple(r) for r in contacts.shared_contact_groups(customers).collect()}
    assert got == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (5, 5, 2), (6, 5, 2)}


def test_matches_union_find_on_stored_customers(spark):
    customers = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "customers")
    expected = brute_force_groups([(r["id"], r["phone"], r["email"]) for r in customers.collect()])
    got = {tuple(r) for r in contacts.shared_contact_groups(customers).collect()}
    assert got == expected


def test_long_chain_is_one_group(spark):
    # Made-up chain: customer i shares a phone with i+1 when i is even and an e-mail when i is odd.
    n = 120
    rows = []
    for i in range(1, n + 1):
        phone = f"90000{(i + 1) // 2:05d}"
        email = f"p{i // 2}@mail.com"
        rows.append((i, f"C{i}", phone, email, None, None, Decimal("1"), "ACTIVE"))
    got = contacts.shared_contact_groups(spark.createDataFrame(rows, schemas.CUSTOMERS)).collect()
    assert {(r[1], r[2]) for r in got} == {(1, n)} and len(got) == n
    assert brute_force_groups([(r[0], r[2], r[3]) for r in rows]) == {tuple(r) for r in got}
