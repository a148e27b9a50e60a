"""The main text of web pages, without the parts that a host repeats from page to page.

Pages are gathered by host. Their words form streams, whose suffix arrays show the
long runs of words on each page; runs that stand on several pages of the host are
boilerplate. Where the markup names an article, these runs are looked for around the
articles, and taken out of the articles that a host puts them into. An article that is
published twice is still an article, and a menu on one page only is still a menu.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.llm.near_duplicates import _bit_map, _marked

RUN_WORDS = 16  # shortest repeated run, a power of two
RUN_PAGES = 3  # pages that must share it
GROUP_PAGES = 256  # pages of one host whose words share a suffix array
GROUP_CHARS = 8_000_000
FILTER_BITS = 1 << 24  # a filter of notices that every task knows, 2 MB; what it lets through is compared exactly
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<[a-z/!?][^>]*(?:>|\Z)"""
    r"""|(?P<text>[^<]+|<)""",
    re.S | re.I,
)
_BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3"
    " h4 h5 h6 head header hr html legend li main nav ol option p pre section select summary table tbody td tfoot th"
    " thead title tr ul".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ASIDE = frozenset("aside button dialog footer form head header menu nav select".split())
_ASIDE_WORDS = re.compile(
    r"""(?:^|[\s"'=_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|sidebar|menu"""
    r"""|nav\w*|breadcrumbs?|share|social|related|newsletter|subscribe|comments?|disqus|footer|site-header)(?:$|[\s"'_-])""",
    re.I,
)
_NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


class Block(NamedTuple):
    text: str
    zone: str  # "article", "aside" or "open" where the markup does not tell


def page_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space collapsed."""
    blocks: list[Block] = []
    parts: list[str] = []
    articles = 0
    skipped, depth = "", 0  # the element that is set aside now, and how many of its name are open

    def close() -> None:
        if text := " ".join("".join(parts).split()):
            blocks.append(Block(text, "aside" if skipped else "article" if articles else "open"))
        parts.clear()

    for m in _MARKUP.finditer(page or ""):
        if m["text"]:
            parts.append(html.unescape(m["text"]))
            continue
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        if name in _BLOCKS:
            close()
        if name in _EMPTY:
            continue
        if name in ("article", "main"):
            close()
            if m["end"]:
                articles = max(0, articles - 1)
            elif not (skipped and articles):  # a comment may be marked up as an article inside one
                articles, skipped = articles + 1, ""  # and an article ends what was left open before it
        if skipped:
            if name == skipped:
                depth += -1 if m["end"] else 1
                if depth == 0:
                    close()
                    skipped = ""
        elif not m["end"]:
            named = " ".join(_NAMING.findall(m["attributes"])) if m["attributes"] else ""
            if (name in _ASIDE and not (name == "header" and articles)) or (
                name not in ("html", "body", "article", "main") and _ASIDE_WORDS.search(named)
            ):
                close()
                skipped, depth = name, 1
    close()
    return blocks


def run_names(words: list[str]) -> np.ndarray:
    """A hash of each run of RUN_WORDS words, by the place where it starts."""
    hashes = np.array([xxhash.xxh3_64_intdigest(w.encode("utf-8", "replace")) for w in words], dtype=np.uint64)
    names = np.zeros(max(0, len(words) - RUN_WORDS + 1), dtype=np.uint64)
    for i in range(RUN_WORDS if len(names) else 0):
        names = (names ^ hashes[i:i + len(names)]) * _FACTOR
        names ^= names >> np.uint64(29)
    return names.view(np.int64)


def runs_of_pages(pages: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """The name of each distinct run of RUN_WORDS words and the number of pages that have it.

    Suffixes are ranked by their first 1, 2, 4 ... words; suffixes of equal rank at
    the end start with the same run and stand side by side in the suffix array.
    """
    lengths = np.array([len(words) + 1 for words in pages])
    numbers: dict[str, int] = {}
    codes = np.empty(lengths.sum(), dtype=np.int64)
    names = np.zeros(len(codes), dtype=np.int64)
    whole = np.zeros(len(codes), dtype=bool)
    at = 0
    for i, words in enumerate(pages):
        codes[at:at + len(words)] = [numbers.setdefault(w, len(numbers)) for w in words]
        codes[at + len(words)] = -1 - i  # ends the page; no run crosses it
        own = run_names(words)
        names[at:at + len(own)], whole[at:at + len(own)] = own, True
        at += len(words) + 1
    rank = np.unique(codes, return_inverse=True)[1]
    span = 1
    while span < RUN_WORDS:
        after = np.zeros_like(rank)
        after[:-span] = rank[span:] + 1
        rank = np.unique(rank * np.int64(len(rank) + 2) + after, return_inverse=True)[1]
        span *= 2
    suffixes = np.argsort(rank, kind="stable")
    suffixes = suffixes[whole[suffixes]]
    page, group = np.repeat(np.arange(len(pages)), lengths)[suffixes], rank[suffixes]
    new_run = np.diff(group, prepend=-1) != 0
    new_page = new_run | (np.diff(page, prepend=-1) != 0)
    return names[suffixes[new_run]], np.bincount(np.cumsum(new_run) - 1, new_page).astype(np.int64)


def without_runs(blocks: list[str], common: np.ndarray) -> str:
    """The blocks without what lies in runs named in `common`, joined by an empty line.

    Runs over several blocks only take whole blocks: the first word of an article
    often follows the same menu on other pages too.
    """
    words = [b.split() for b in blocks]
    names = run_names([w for own in words for w in own])
    found = np.flatnonzero(np.isin(names, common))
    block = np.repeat(np.arange(len(words)), [len(own) for own in words])

    def covered(starts: np.ndarray) -> np.ndarray:
        edges = np.zeros(len(block) + 1, dtype=np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + RUN_WORDS, -1)
        return np.cumsum(edges)[:-1] > 0

    left = np.bincount(block[~covered(found)], minlength=len(words)) > 0
    unique = iter((~covered(found[block[found] == block[found + RUN_WORDS - 1]])).tolist())
    kept = [" ".join([w for w in own if next(unique)]) for own in words]
    return "\n\n".join(text for text, some in zip(kept, left) if some and text)


def _host() -> Column:
    return F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def _host_groups(pages: DataFrame) -> DataFrame:
    """The distinct pages (_host, _content, _open), those of a large host dealt over several values of _group."""
    contents = pages.select("_host", "_content", "_open").dropDuplicates(["_host", "_content"])
    size = F.greatest(F.count(F.lit(1)) / GROUP_PAGES, F.sum(F.length(F.array_join("_open", " "))) / GROUP_CHARS)
    return contents.join(contents.groupBy("_host").agg(F.ceil(size).alias("_groups")), "_host").select(
        "_host", "_content", "_open", F.pmod(F.xxhash64("_content"), F.col("_groups")).alias("_group")
    ).checkpoint()


def _common_runs(groups: DataFrame) -> DataFrame:
    """_host, run and _groups of the runs on RUN_PAGES pages of a host.

    Each group has a suffix array of its own and reports its runs with their pages;
    added up over all groups of the host, these show which runs are common.
    """
    def counted(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        names, counts = runs_of_pages([" ".join(blocks).split() for blocks in group["_open"].to_pylist()])
        host, number = (pa.repeat(k, len(names)) for k in key)
        return pa.table({"_host": host, "_group": number, "run": names, "pages": counts})

    runs = groups.groupBy("_host", "_group").applyInArrow(counted, "_host string, _group long, run long, pages long")
    return runs.groupBy("_host", "run").agg(F.sum("pages").alias("pages"), F.collect_list("_group").alias("_groups")).where(
        F.col("pages") >= RUN_PAGES
    )


def _unmarked_texts(pages: DataFrame) -> DataFrame:
    """_host, _content and text of each distinct page without an article: what its host doesn't repeat."""
    def cleaned(group: pa.Table, runs: pa.Table) -> pa.Table:
        common = runs["run"].to_numpy()
        texts = [without_runs(blocks, common) for blocks in group["_open"].to_pylist()]
        return pa.table({"_host": group["_host"], "_content": group["_content"], "text": pa.array(texts, pa.string())})

    groups = _host_groups(pages)
    common = _common_runs(groups).select("_host", F.explode("_groups").alias("_group"), "run")
    return groups.groupBy("_host", "_group").cogroup(common.groupBy("_host", "_group")).applyInArrow(
        cleaned, "_host string, _content string, text string"
    )


def _notices(pages: DataFrame) -> DataFrame:
    """_host and run of what a host repeats around its marked articles, in blocks of RUN_WORDS words or more.

    A block that the page's own article has too is its title or a quotation.
    """
    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls, contents, outside = [], [], []
            for url, page in zip(batch.column(0), batch.column(1)):
                blocks = page_blocks(page.as_py())
                article = "\n".join(b.text for b in blocks if b.zone == "article")
                long = [b.text for b in blocks if b.zone != "article" and len(b.text.split()) >= RUN_WORDS and b.text not in article]
                if article and long:
                    urls.append(url.as_py())
                    contents.append(xxhash.xxh3_128_hexdigest("\n".join(b.text for b in blocks).encode("utf-8", "replace")))
                    outside.append(long)
            yield pa.RecordBatch.from_arrays(
                [pa.array(urls, pa.string()), pa.array(contents, pa.string()), pa.array(outside, pa.list_(pa.string()))],
                ["url", "_content", "_open"],
            )

    found = pages.select("url", "html").mapInArrow(around, "url string, _content string, _open array<string>")
    return _common_runs(_host_groups(found.withColumn("_host", _host()).checkpoint())).select("_host", "run").checkpoint()


def _without_notices(articles: DataFrame, notices: DataFrame) -> DataFrame:
    """page_id, url and text of marked articles, without the notices in RUN_PAGES different articles of the host.

    What stands around other articles and in fewer than that may be a teaser of the
    article. Editions of one article count as one: most share their least run.
    """
    runs = articles.select("_host", "_content", "_rest", F.explode("_runs").alias("run")).distinct().join(notices, ["_host", "run"])
    common = runs.groupBy("_host", "run").agg(F.count_distinct("_rest").alias("articles")).where(F.col("articles") >= RUN_PAGES)
    gone = runs.join(common, ["_host", "run"], "left_semi").groupBy("_host", "_content").agg(F.collect_list("run").alias("_gone"))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                without_runs(text.split("\n\n"), np.array(runs, dtype=np.int64)) or text if runs else text
                for text, runs in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    found = articles.join(gone, ["_host", "_content"], "left").select("page_id", "url", "text", "_gone")
    return found.mapInArrow(cleaned, found.drop("_gone").schema)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points of text) of every page, one row per input row.

    `pages` needs page_id, url and html; further columns are ignored. A missing
    page, or one without main text, has an empty text. Where the markup names no
    article, runs of RUN_WORDS words that stand on RUN_PAGES such pages of the host
    go. From a marked article go those that stand around the articles of RUN_PAGES
    pages and within RUN_PAGES different articles. Equal pages count as one, and
    pages without a host as of one host.
    """
    schema = T.StructType([
        pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType()), T.StructField("_open", T.ArrayType(T.StringType())),
        T.StructField("_runs", T.ArrayType(T.LongType())), T.StructField("_rest", T.LongType()),
    ])
    notices = _notices(pages)
    known = None if notices.isEmpty() else pages.sparkSession.sparkContext.broadcast(
        _bit_map(notices.select(F.col("run").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("slot")))[:FILTER_BITS // 64].copy()
    )

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, unmarked, runs, rest = [], [], [], []
            for page in batch.column(2):
                blocks = page_blocks(page.as_py())
                article = [b.text for b in blocks if b.zone == "article"]
                texts.append("\n\n".join(article))
                unmarked.append(None if article else [b.text for b in blocks if b.zone == "open"] or None)
                names = run_names(" ".join(article).split() if known else [])
                likely = _marked(known.value, names & (FILTER_BITS - 1)) if len(names) else np.zeros(0, dtype=bool)
                runs.append(np.unique(names[likely]).tolist() if likely.any() else None)
                rest.append(int(names[~likely if not likely.all() else likely].min()) if likely.any() else None)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(unmarked, pa.list_(pa.string())),
                pa.array(runs, pa.list_(pa.int64())), pa.array(rest, pa.int64()),
            ], schema.names)

    found = pages.select("page_id", "url", "html").mapInArrow(parsed, schema).checkpoint()
    texts = found.where("_open is null and _runs is null").select("page_id", "url", "text")
    unmarked = found.where("_open is not null").select(
        "page_id", "url", "_open", _host().alias("_host"), F.md5(F.array_join("_open", "\n")).alias("_content")
    )
    if not unmarked.isEmpty():
        texts = texts.unionByName(unmarked.join(_unmarked_texts(unmarked), ["_host", "_content"]).select("page_id", "url", "text"))
    articles = found.where("_runs is not null").withColumns({"_host": _host(), "_content": F.md5("text")})
    if not articles.isEmpty():
        texts = texts.unionByName(_without_notices(articles, notices))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
