"""Text helpers agree with their plain-Python definitions on awkward inputs."""

import random
import re
import urllib.parse
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from subledger.functions.text import money_text, parse_money, parse_ymd, strip_text, url_quote


def test_url_quote_matches_percent_encoding(spark):
    rng = random.Random(3)
    alphabet = [chr(c) for c in range(1, 128)] + list("₹éßü中文😀ا") + [" ", " "]
    samples = ["", "Internet Bill - 2026-12", "a+b*c~d/e f", "100%", "₹500.0"]
    samples += ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 30))) for _ in range(300)]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(url_quote("s")).collect()]
    assert got == [urllib.parse.quote(s, safe="/") for s in samples]


def test_strip_matches_python(spark):
    samples = [" a ", "\ta\n", " a ", "\x1ca\x1f", "a b", "", "  ", "​a"]
    got = [r[0] for r in spark.createDataFrame([(s,) for s in samples], "s string").select(strip_text("s")).collect()]
    assert got == [s.strip() for s in samples]


def test_money_parsing_and_printing(spark):
    cases = {
        "500": Decimal("500.00"), " 12.345 ": Decimal("12.35"), "-5": Decimal("-5.00"), "1e3": Decimal("1000.00"),
        ".5": Decimal("0.50"), "5.": Decimal("5.00"), "0.005": Decimal("0.01"), "-0.005": Decimal("-0.01"),
        "abc": None, "": None, "1,000": None, "12d": None, "nan": None, "inf": None, "1_000": None,
        "9" * 17: None, "1e20": None, "+7": Decimal("7.00"),
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r[0]: r[1] for r in df.select("s", parse_money("s")).collect()}
    assert got == cases
    printed = spark.createDataFrame([(Decimal(v),) for v in ("500.00", "499.50", "499.25", "-5.00", "0.00")], "a decimal(18,2)")
    assert [r[0] for r in printed.select(money_text("a")).collect()] == ["500.0", "499.5", "499.25", "-5.0", "0.0"]
    assert Decimal("0.005").quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) == Decimal("0.01")


def test_ymd_parsing(spark):
    cases = ["2024-3-5", "2024-03-05", "05/03/2024", "2026-02-30", "soon", "", " 2024-01-01", "2024-01-01 ", "24-1-1"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r[0] for r in df.select(parse_ymd("s").cast("string")).collect()]
    assert got == ["2024-03-05", "2024-03-05", None, None, None, None, None, None, None]


def test_money_parsing_matches_python_on_random_text(spark):
    number = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

    def reference(text):
        t = text.strip()
        if not number.fullmatch(t):
            return None
        try:
            v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return v if abs(v) < Decimal(10) ** 16 else None

    rng = random.Random(11)
    pieces = list("0123456789") * 3 + ["+", "-", ".", "e", "E", " ", ",", "_", "x", "9" * 8, "0" * 6]
    samples = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 8))) for _ in range(400)]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(parse_money("s")).collect()]
    assert got == [reference(s) for s in samples]
