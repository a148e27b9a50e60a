"""Finding personal data in texts.

Regular expressions propose spans, validators confirm them (Luhn for cards,
mod-97 for bank accounts, octet range for addresses), and words close to a span
raise or lower its score. Spans of kinds that a pattern and validator settle on
their own (email, ip, card, phone) are always reported; the weaker kinds need
enough context.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "secret")
CERTAIN = KINDS[:4]
MIN_SCORE = 0.5
CONTEXT_CHARS = 40

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}))")  # and what follows in capitals
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?0?[0-9]{2,4}\)?[\x20/.-][0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9])")
SECRET_CHARS = 20  # at least, in one part or several with dots between
_SECRET = re.compile(
    r"(?<![A-Za-z0-9])(?=[A-Za-z0-9_/+.=-]{20})[A-Za-z0-9_/+-]++(?:={0,2}\.+[A-Za-z0-9_/+-]++)*+"
)

# Characters of a bank account number by country code.
_IBAN_LENGTHS = {code: int(n) for n, codes in (line.split(":") for line in """\
15:NO
16:BE
18:DK FI FK FO GL NL SD
19:MK SI
20:AT BA EE KZ LT LU MN XK
21:CH HR LI LV
22:BG BH CR DE GB GE IE ME RS VA
23:AE GI IL IQ OM SO TL
24:AD CZ ES MD PK RO SA SE SK TN VG
25:LY PT ST
26:IS TR
27:BI DJ FR GR IT MC MR SM
28:AL AZ BY CY DO GT HN HU LB NI PL SV
29:BR EG PS QA UA
30:JO KW MU YE
31:MT SC
32:LC
33:RU""".splitlines()) for code in codes.split()}

# Words near a span that speak for its kind, and words that speak against any kind.
_FOR = {
    "iban": re.compile(r"iban|account|bank|konto|cuenta|compte", re.I),
    "local_phone": re.compile(r"phone|tel|call|mobile|fax|anruf|llama|appel", re.I),
    "secret": re.compile(r"(?:(?:token|secret|password|passwd|api[_ -]?key)[\"']?\s*[:=]\s*[\"']?|\bbearer\s+)$", re.I),
}
_AGAINST = re.compile(r"order|invoice|isbn|version|serial|part no", re.I)
_START = {"iban": 0.8, "local_phone": 0.2, "secret": 0.1}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def passes_luhn(text: str) -> bool:
    """True if the digits of `text` carry a valid Luhn check digit."""
    digits = _digits(text)[::-1]
    doubled = (2 * d - 9 * (d > 4) for d in digits[1::2])
    return (sum(digits[::2]) + sum(doubled)) % 10 == 0


def passes_mod97(text: str) -> bool:
    """True if `text` is a bank account number whose two check digits fit."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local@domain.tld, found from each @ so that long runs of letters cost nothing."""
    at, floor = text.find("@"), 0
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        floor = domain.end() if domain else at + 1
        if domain:
            yield start, floor
        at = text.find("@", floor)


def _certain(text: str) -> Iterator[Span]:
    for start, end in _emails(text):
        yield Span("email", start, end, 1.0)
    if "." in text:
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
            if all(len(p) <= 3 and int(p) <= 255 for p in parts):
                yield Span("ip", *m.span(), 1.0)
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(_digits(m[0])) <= 19 and passes_luhn(m[0]):
            yield Span("card", *m.span(), 1.0)
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            yield Span("phone", *m.span(), 1.0)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers as long as their country's are; for other country codes, the longest run of words that fits."""
    floor = 0
    for m in _IBAN.finditer(text):
        start, last = m.span(1)
        length = _IBAN_LENGTHS.get(m[1][:2])
        for end in range(last, start + 14, -1) if start >= floor else ():
            inside = text[end - 1] == " " or (text[end:end + 1].isascii() and text[end:end + 1].isalnum())
            number = text[start:end]
            if not inside and length in (None, len(number) - number.count(" ")) and passes_mod97(number):
                yield start, end
                floor = end
                break


def _likely(text: str) -> Iterator[Span]:
    proposed = [("iban", *span) for span in _ibans(text)]
    proposed += [("local_phone", *m.span()) for m in _LOCAL_PHONE.finditer(text)]
    proposed += [
        ("secret", *m.span()) for m in _SECRET.finditer(text)
        if len(m[0]) >= SECRET_CHARS and any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0])
    ]
    for kind, start, end in proposed:
        before = text[max(0, start - CONTEXT_CHARS):start]
        named = bool(_FOR[kind].search(before))
        score = _START[kind] + 0.6 * named - 0.4 * bool(_AGAINST.search(before))
        if kind == "iban" or kind == "secret" and named:
            score = max(score, MIN_SCORE)  # its check digits fit or it is called a secret, whatever else stands before it
        if score >= MIN_SCORE:
            yield Span(kind, start, end, round(min(score, 1.0), 2))


def find_personal_data(text: str | None) -> list[Span]:
    """All spans by kind, then start; offsets are code points, ends exclusive. A missing text has none.

    Spans of the certain kinds are reported whatever they overlap; a span of a
    weaker kind is left out where it overlaps a certain one, except for account
    numbers and secrets that reach beyond it: digits within one can look like a
    card, and the rest would stay.
    """
    if not text:
        return []
    spans = list(_certain(text))
    taken = sorted((s.start, s.end) for s in spans)
    spans += [s for s in _likely(text) if not any(
        a < s.end and s.start < b and (s.kind == "local_phone" or a <= s.start and s.end <= b) for a, b in taken
    )]
    return sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))


def redact(text: str | None, spans: list[Span]) -> str | None:
    """`text` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    if not spans:
        return text
    parts, done = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= done:
            parts += [text[done:s.start], f"<{s.kind.upper()}>"]
        done = max(done, s.end)
    return "".join([*parts, text[done:]])


def _notation(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def personal_data_spans(documents: DataFrame) -> DataFrame:
    """Personal data of every document, one row per input row.

    `documents` needs doc_id and text; further columns are ignored. Returns
    doc_id, the number of spans of each certain kind (n_email, n_ip, n_card,
    n_phone), base_sha256 (digest of those spans), spans (all spans as
    kind:start:end, comma-joined) and lowest_score (null without spans).
    """
    schema = T.StructType(
        [documents.schema["doc_id"]]
        + [T.StructField(f"n_{k}", T.LongType()) for k in CERTAIN]
        + [T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType()),
           T.StructField("lowest_score", T.DoubleType())]
    )

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [find_personal_data(x.as_py()) for x in batch.column(1)]
            base = [[s for s in r if s.kind in CERTAIN] for r in rows]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                *(pa.array([sum(s.kind == k for s in r) for r in base], pa.int64()) for k in CERTAIN),
                pa.array([hashlib.sha256(_notation(r).encode()).hexdigest() for r in base], pa.string()),
                pa.array([_notation(r) for r in rows], pa.string()),
                pa.array([min((s.score for s in r), default=None) for r in rows], pa.float64()),
            ], schema.names)

    return documents.select("doc_id", "text").mapInArrow(found, schema)


def redact_documents(documents: DataFrame) -> DataFrame:
    """`documents` with personal data in `text` replaced by its kind; all other columns stay as they are."""
    at = documents.columns.index("text")

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (x.as_py() for x in batch.column(at))
            clean = pa.array([redact(x, find_personal_data(x)) for x in texts], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), clean)

    return documents.mapInArrow(redacted, documents.schema)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every stored document."""
    return personal_data_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"))
