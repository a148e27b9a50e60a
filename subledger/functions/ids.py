"""Row positions and surrogate keys, numbered in a distributed way.

Rows are range-partitioned and sorted by their ordering key, so every partition
holds one stretch of the global order and a row's place inside it is known
without moving it again. The per-partition counts (one row per partition) turn
into running offsets that are added to each row's place. The result equals a
global row_number over the key at every size of input, no task sees more than
its own stretch, and a key range of any shape is spread evenly because Spark
samples the range bounds.

The sorted rows are checkpointed before they are counted, so counts and places
come from the same rows even if a task runs again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id holds the partition above this bit and the row's place below it.
_PLACE_BITS = 33


def with_positions(df: DataFrame, *order: str, name: str = "position") -> DataFrame:
    """Adds `name`, the 0-based global position of each row in the order of the given columns.

    Ties get distinct positions in no set order, so callers that need repeatable
    positions pass columns that tell all rows apart.
    """
    placed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright("_place", _PLACE_BITS)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so a single ordered window and a broadcast are bounded.
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)))
        .select(*df.columns, name)
    )


def assign_ids(df: DataFrame, key: str, base: Column | int, id_col: str = "id") -> DataFrame:
    """Adds `id_col` = base + rank of `key` (1, 2, ...). `key` must be a unique, non-NULL column."""
    base_col = base if isinstance(base, Column) else F.lit(base)
    numbered = with_positions(df, key, name="_position")
    return numbered.withColumn(id_col, (base_col + F.col("_position") + 1).cast("bigint")).drop("_position")


def high_water_mark(table: DataFrame, id_col: str = "id") -> Column:
    """Largest id in the table as a scalar column (0 for an empty table)."""
    return F.coalesce(table.agg(F.max(id_col)).scalar(), F.lit(0)).cast("bigint")
