"""Values that lie close to a rounding border, empty text, and publishing after a stop."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from subledger import schemas
from subledger.functions.text import parse_money
from subledger.operators.metrics import percent_half_even
from subledger.plans import jobs
from subledger.plans.store import TableStore
from subledger.sources import exports


def test_amounts_are_rounded_once(spark):
    texts = ["0.0049999999999999999999", "0.005", "-0.005", "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_money("t"))
    assert [r[0] for r in df.collect()] == [Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), Decimal("1000.00")]


def test_percentages_are_rounded_once(spark):
    rows = [(Decimal("123499999.99"), Decimal("1000000000.00")), (Decimal("12.35"), Decimal("100.00")), (Decimal("1"), Decimal("0"))]
    df = spark.createDataFrame(rows, "a decimal(28,2), b decimal(28,2)")
    assert [r[0] for r in df.select(percent_half_even(F.col("a"), F.col("b"), 1)).collect()] == [12.3, 12.4, None]


def test_export_keeps_empty_text_and_microseconds(spark, work):
    at = dt.datetime(2026, 5, 1, 10, 0, 0, 123456)
    row = (1, "INCOME", "Bill Payment", Decimal("5.00"), "", at, None, at, at, None, "")
    ledger = spark.createDataFrame([row], schemas.LEDGER)
    got = exports.export_transactions(spark, ledger, spark.createDataFrame([], schemas.BILLS), f"{work}/out").first()
    assert (got["note"], got["payment_method"], got["customer"]) == ("", "", None)
    assert got["date"].replace(tzinfo=None) == at


def test_publishing_passes_over_a_version_that_was_never_completed(spark, work):
    store = TableStore(spark, f"{work}/books")
    path = store.stage("plans", spark.createDataFrame([("A", Decimal("1"))], schemas.TABLES["plans"]))
    store.publish(replace={"plans": path})
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(f"{work}/books/_published/v=2/_temporary/0")
    hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(hadoop)
    assert TableStore(spark, store.root).publish(replace={"plans": path}) == 3
    assert TableStore(spark, store.root).read("plans").count() == 1


def test_second_snapshot_into_the_same_place_fails(spark, sf0001, work):
    jobs.snapshot_tables(spark, sf0001, work=work).count()
    try:
        jobs.snapshot_tables(spark, sf0001, work=work)
    except Exception as err:
        assert "exist" in str(err).lower()
    else:
        raise AssertionError("the snapshot was overwritten")
