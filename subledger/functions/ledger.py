"""The income ledger as distinct entries.

The ledger extract may deliver the same entry more than once (same id, identical
row), so every figure built on it first keeps one row per id. This is an
aggregate on id with map-side partial aggregation: copies that land in the same
input split collapse before the shuffle, and ids are spread evenly, so no task
gets a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_entries(ledger: DataFrame, *columns: str) -> DataFrame:
    """One row per ledger id, keeping only the named columns (plus id) so the scan is pruned."""
    keep = ["id", *[c for c in columns if c != "id"]]
    return ledger.select(*keep).dropDuplicates(["id"])
