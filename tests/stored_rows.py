"""Comparing jobs with other engines: stored tables as DuckDB views, and rows with numbers normalised."""

import datetime as dt
import decimal
import os


def duck(tables_dir: str):
    """A DuckDB connection with one view per stored table found in `tables_dir`."""
    import duckdb

    from subledger import schemas

    con = duckdb.connect()
    for name in schemas.TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, int):
        return value
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in records]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual, expected, ordered: bool = False):
    a, e = rows_of(actual), rows_of(expected)
    if not ordered:
        a, e = sorted(a, key=sort_key), sorted(e, key=sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
