"""Copies of the books without people's data, in which everything can still be joined.

A personal value is replaced by a keyed digest (HMAC-SHA256) of itself. Equal
values get equal replacements, here and in later runs with the same secret, so
counts, groups and joins by name or phone stay right. Who lacks the secret can't
test a guess. Everything is column expressions over single rows: no shuffle, and
no table of replacements that would have to be kept safe.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ledger import distinct_entries
from ..functions.text import strip_text

# The kind of value in each personal column, and how its replacements look.
PERSONAL = {
    "customers": {"name": "name", "phone": "phone", "email": "email", "address": "address"},
    "ledger_entries": {"customer": "name"},
}
SHAPES = {"name": "Person %s", "phone": "phone-%s", "email": "%s@example.invalid", "address": "Address %s"}
_BLOCK = 64  # bytes in a block of SHA-256


def keyed_digest(value: Column, secret: str, purpose: str) -> Column:
    """The first 128 bits, as hex, of the HMAC-SHA256 of a text.

    The key is a digest of the secret and the purpose, so equal texts of different
    purposes have nothing in common.
    """
    key = hashlib.sha256(f"{purpose}:{secret}".encode()).digest().ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256)
    return F.left(F.sha2(F.concat(outer, F.unhex(digest)), 256), F.lit(32))


def _has_text(column: str) -> Column:
    return strip_text(column) != ""


def anonymized(table: DataFrame, name: str, secret: str) -> DataFrame:
    """A table with its personal values replaced; missing and blank ones, and all other columns, stay as they are.

    Notes of ledger entries may name people, so only those that just name the bill stay.
    """
    replaced = {
        column: F.when(_has_text(column), F.format_string(SHAPES[kind], keyed_digest(F.col(column), secret, kind))).otherwise(F.col(column))
        for column, kind in PERSONAL.get(name, {}).items()
    }
    if name == "ledger_entries":
        replaced["note"] = F.when(F.col("note") == F.concat(F.lit("Bill #"), F.col("bill_id"), F.lit(" Payment")), F.col("note"))
    return table.withColumns(replaced) if replaced else table


def replacements(customers: DataFrame, ledger: DataFrame) -> DataFrame:
    """table_name, row_id, column_name and replacement of each personal value in anonymized tables.

    Ledger entries that were delivered twice count once.
    """

    def listed(table: DataFrame, name: str) -> DataFrame:
        columns = list(PERSONAL[name])
        return table.select("id", *columns).unpivot("id", columns, "column_name", "replacement").where(_has_text("replacement")).select(
            F.lit(name).alias("table_name"), F.col("id").alias("row_id"), "column_name", "replacement"
        )

    return listed(customers, "customers").unionByName(listed(distinct_entries(ledger, "customer"), "ledger_entries"))
