"""What was last known before a moment, for keys of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest_before(rows: DataFrame, key: list[str], order: str, value: str, name: str) -> DataFrame:
    """Adds `name`: the last `value` that is not null among rows of the same key with a smaller `order`.

    Keys are never null. Rows are range-partitioned by key and order, so a key with
    very many rows lies in several stretches. Each stretch looks within itself, and
    one row per stretch carries the last value on to the next ones.
    """
    placed = rows.repartitionByRange(*key, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    at = F.when(F.col(value).isNotNull(), F.col(order))
    earlier_parts = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        placed.groupBy(*key, "_part").agg(F.max_by(value, at).alias("_last"))
        .withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier_parts)).drop("_last")
    )
    earlier_rows = Window.partitionBy(*key, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn("_own", F.last(value, ignorenulls=True).over(earlier_rows)).join(carried, [*key, "_part"])
        .withColumn(name, F.coalesce("_own", "_carried")).drop("_own", "_carried", "_part")
    )
