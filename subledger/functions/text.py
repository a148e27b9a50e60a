"""Column expressions for parsing and formatting the text that forms and dumps carry.

All of these are built-in Spark SQL expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MONEY

# Leading or trailing whitespace as Python's str.strip() sees it: Unicode white
# space plus the ASCII file, group, record and unit separators.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# A plain decimal number: optional sign, ASCII digits with an optional point,
# optional exponent. Rejects nan, inf, digit separators and type suffixes.
_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A calendar date written year-month-day, 4-digit year, 1 or 2 digit month and day.
_YMD = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Largest magnitude a decimal(18,2) can hold is below 10^16.
_MONEY_LIMIT = 10**16


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Removes leading and trailing Unicode whitespace, like str.strip()."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """True when NULL or empty (not stripped)."""
    c = col_of(c)
    return c.isNull() | (c == "")


def parse_money(c: Column | str) -> Column:
    """Text to decimal(18,2), rounded half-up; NULL unless the trimmed text is a plain number that fits."""
    t = strip_text(c)
    # Digits that a cast would round into the ones that decide are cut off first.
    short = F.regexp_replace(t, r"^([^eE.]*\.[0-9]{17})[0-9]+$", "$1")
    wide = F.when(t.rlike(_NUMBER), short.try_cast("decimal(38,18)"))
    rounded = F.round(wide, 2)
    return F.when(F.abs(rounded) < F.lit(_MONEY_LIMIT).cast("decimal(38,0)"), rounded.cast(MONEY))


def is_money(c: Column | str) -> Column:
    """True when the text parses with parse_money (NULL text is not a number)."""
    return parse_money(c).isNotNull()


def parse_ymd(c: Column | str) -> Column:
    """Strict year-month-day text to date; NULL for anything else or an invalid calendar day."""
    c = col_of(c)
    return F.when(c.rlike(_YMD), F.try_to_date(c, "yyyy-M-d"))


def is_ten_digits(c: Column | str) -> Column:
    """Exactly ten Unicode decimal digits and nothing else (a trailing newline fails)."""
    return F.coalesce(col_of(c).rlike(r"\A\p{Nd}{10}\z"), F.lit(False))


def money_text(c: Column | str) -> Column:
    """Prints an amount the way a Python float prints it: 500.00 -> 500.0, 499.50 -> 499.5."""
    return F.regexp_replace(col_of(c).cast("string"), r"(\.[0-9])0\z", "$1")


def url_quote(c: Column | str) -> Column:
    """Percent-encodes UTF-8 text leaving only letters, digits and _ . - ~ / as they are.

    Spark's url_encode follows HTML form encoding; four replacements turn it into
    plain percent-encoding with '/' kept.
    """
    e = F.url_encode(col_of(c))
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    e = F.replace(e, F.lit("%7E"), F.lit("~"))
    return F.replace(e, F.lit("%2F"), F.lit("/"))


def upper_is(c: Column | str, value: str) -> Column:
    """upper(c) == value, with NULL treated as not equal."""
    return F.coalesce(F.upper(col_of(c)) == value, F.lit(False))


def exactly(c: Column | str, value: str) -> Column:
    """c == value with NULL treated as not equal."""
    return col_of(c).eqNullSafe(value)


def bill_is_paid(status: Column | str = "status") -> Column:
    """A bill is paid when its upper-cased status is exactly PAID."""
    return upper_is(status, "PAID")


def bill_is_open(status: Column | str = "status") -> Column:
    """Open: status NULL or upper-cased status other than PAID."""
    return ~bill_is_paid(status)


def month_of(c: Column | str) -> Column:
    """yyyy-MM of a date or timestamp."""
    return F.date_format(col_of(c), "yyyy-MM")


def sum0(c: Column | str) -> Column:
    """Sum that gives 0 instead of NULL when there is nothing to add."""
    s = F.sum(col_of(c))
    return F.coalesce(s, F.lit(0).cast(MONEY))


def month_range(month: str) -> tuple[dt.datetime, dt.datetime]:
    """Start of a yyyy-MM month and start of the next, as datetimes."""
    y, m = (int(p) for p in month.split("-"))
    start = dt.datetime(y, m, 1)
    nxt = dt.datetime(y + (m == 12), m % 12 + 1, 1)
    return start, nxt


def literal(value: dt.datetime | dt.date) -> Column:
    """A zone-free timestamp literal for a datetime, a date literal for a date."""
    if isinstance(value, dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return F.lit(value.isoformat()).cast("date")


def in_range(c: Column | str, start: dt.date, end: dt.date) -> Column:
    """start <= c < end: a range predicate that Parquet can push down."""
    c = col_of(c)
    return (c >= literal(start)) & (c < literal(end))


def to_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Accepts 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-dd', a date or a datetime."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def to_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    return to_datetime(value).date()
