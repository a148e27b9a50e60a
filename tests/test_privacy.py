"""Anonymized copies of the books, against Python's own keyed digests and the tables they were made from."""

import hashlib
import hmac

from pyspark.sql import functions as F

from stored_rows import assert_same_rows
from subledger.operators import privacy
from subledger.plans import jobs
from subledger.sources.tables import read_table


def test_digest_is_a_keyed_digest(spark):
    texts = ["", "Asha", "Asha ", "é漢🙂", "x" * 1000]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in rows.select(privacy.keyed_digest(F.col("t"), "s3", "name")).collect()]
    key = hashlib.sha256(b"name:s3").digest()
    assert got == [hmac.new(key, t.encode(), "sha256").hexdigest()[:32] for t in texts]


def test_copies_join_as_before_and_name_nobody(spark, sf0001, work):
    listed = jobs.anonymize_books(spark, sf0001, "one", work=work)
    values = {}
    for name, columns in privacy.PERSONAL.items():
        for row in read_table(spark, sf0001, name).select("id", *columns).collect():
            for column, kind in columns.items():
                if (row[column] or "").strip():
                    values[name, row["id"], column] = kind, row[column]
    got = {tuple(r)[:3]: r["replacement"] for r in listed.collect()}
    assert listed.count() == len(got) and got.keys() == values.keys()
    pairs = {(*values[key], got[key]) for key in got}
    assert len(pairs) == len(set(values.values())) == len(set(got.values()))  # one to one within a kind
    assert not set(got.values()) & {text for _, text in values.values()}

    assert_same_rows(jobs.anonymize_books(spark, sf0001, "one", work=work).collect(), listed.collect())
    assert not set(got.values()) & {r["replacement"] for r in jobs.anonymize_books(spark, sf0001, "two", work=work).collect()}


def test_everything_else_stays(spark, sf0001):
    for name in ("customers", "bills", "ledger_entries"):
        before = read_table(spark, sf0001, name)
        after = privacy.anonymized(before, name, "one")
        other = [c for c in before.columns if c not in privacy.PERSONAL.get(name, {}) and c != "note"]
        assert after.schema == before.schema
        assert_same_rows(after.select(other).collect(), before.select(other).collect())
    notes = after.where("note is not null").select("note", "bill_id").collect()
    assert notes and all(r["note"] == f"Bill #{r['bill_id']} Payment" for r in notes)
