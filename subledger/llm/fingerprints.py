"""Document fingerprints as invertible Bloom lookup sketches.

A text is cut into passages of about a sixteenth of its length that end at line
breaks where they can. Each passage's digest is added to three cells of a small
table, and the table is the fingerprint. Subtracting two tables cancels the
passages both versions share; cells left with a single digest give it up, which
frees others, until the differing passages are known. If the difference is too
large for the table, the digests are spread over more tables and tried again.

Everything is column expressions, so no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import with_positions

PASSAGES = 16  # a text has at most this many
ROWS, WIDTH = 3, 8  # a digest lies in one of WIDTH cells (a power of two) of each row
ROUNDS = 10  # of peeling; a table that still holds digests then has failed
SPREADS = (4, 32)  # tables used by each further attempt
CHECK_BITS = 24  # low bits of a digest, a check value of the bits above


def passage_chars(n_chars: Column) -> Column:
    """Least length of a passage for a text of n_chars: a power of two, so versions of similar length agree."""
    return F.pow(2, F.ceil(F.log2(F.greatest(n_chars / PASSAGES, F.lit(1))))).cast("int")


def _checked(value: Column) -> Column:
    """A digest made of a value and its check value."""
    return F.shiftleft(value, CHECK_BITS).bitwiseOR(F.hash(value).bitwiseAND(F.lit((1 << CHECK_BITS) - 1)).cast("bigint"))


def passage_digests(text: Column, chars: Column) -> Column:
    """Digests of a text's passages, each with its check value in the low bits.

    The second and later copies of a passage count as passages of their own.
    """
    pattern = F.format_string(r"(?s).{1,%d}+[^\n]{0,%d}+\n?", chars, chars)
    plain = F.sort_array(F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda p: F.xxhash64(p)))
    copy = lambda digests, d, i: i - F.array_position(digests, d).cast("int")
    return _let(plain, lambda digests: F.transform(
        digests, lambda d, i: _checked(F.shiftright(F.xxhash64(d, copy(digests, d, i)), CHECK_BITS))
    ))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once."""
    return F.transform(F.array(value), use)[0]


def _in_cell(digest: Column, row: int, cell: Column) -> Column:
    return F.shiftright(digest, CHECK_BITS + 3 * row).bitwiseAND(F.lit(WIDTH - 1)) == cell


def _with_digests(cells: Column, digests: Column) -> Column:
    """A table after each digest is combined by XOR with its cell in every row: added if absent, else taken out."""

    def cells_of(row: int) -> Column:
        return F.transform(F.slice(cells, row * WIDTH + 1, WIDTH), lambda cell, w: F.aggregate(
            digests, cell, lambda c, d: F.when(_in_cell(d, row, w), c.bitwiseXOR(d)).otherwise(c)
        ))

    return F.concat(*map(cells_of, range(ROWS)))


def digest_table(digests: Column) -> Column:
    """The table that holds the given digests."""
    return _with_digests(F.array_repeat(F.lit(0).cast("bigint"), ROWS * WIDTH), digests)


def peel(one: Column, other: Column) -> Column:
    """Digests that lie in only one of two tables, or null if too many do to tell.

    A cell holds a single digest exactly when its check value fits. Taking that
    digest out of its other cells leaves further single ones, round by round.
    """
    start = F.struct(
        F.zip_with(one, other, lambda a, b: a.bitwiseXOR(b)).alias("cells"),
        F.array().cast("array<bigint>").alias("found"), F.lit(False).alias("stuck"),
    )

    def one_round(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.filter(
            state["cells"], lambda c: (c != 0) & (c == _checked(F.shiftright(c, CHECK_BITS)))
        ))
        further = lambda s: F.struct(
            _with_digests(state["cells"], s).alias("cells"), F.concat(state["found"], s).alias("found"),
            (F.size(s) == 0).alias("stuck"),
        )
        return F.when(state["stuck"], state).otherwise(_let(single, further))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round,
        lambda state: F.when(F.forall(state["cells"], lambda c: c == 0), state["found"]),
    )


def differing_digests(one: Column, other: Column, one_table: Column, other_table: Column) -> Column:
    """Digests found in only one of two versions.

    The two fingerprint tables are tried first, then more tables, each for a
    share of the digests; what even those can't tell is compared digest by digest.
    """

    def attempt(tables: int) -> Column:
        mine = lambda digests, t: F.filter(digests, lambda d: F.shiftright(d, CHECK_BITS + 3 * ROWS).bitwiseAND(F.lit(tables - 1)) == t)
        return F.flatten(F.transform(
            F.sequence(F.lit(0), F.lit(tables - 1)),
            lambda t: peel(_let(mine(one, t), digest_table), _let(mine(other, t), digest_table)),
        ))

    exact = F.concat(F.array_except(one, other), F.array_except(other, one))
    return F.coalesce(peel(one_table, other_table), *(attempt(n) for n in SPREADS), exact)


def likeness(differing: Column, one: Column, other: Column) -> Column:
    """Share of passages that two versions have in common, 0 to 1; two empty texts are alike."""
    total = F.size(one) + F.size(other)
    return F.when(total == 0, 1.0).otherwise(1 - F.size(differing) / total)


def fingerprint_text(chars: Column, cells: Column) -> Column:
    """A table as text: the passage length, then the cells."""
    return F.concat_ws(":", chars.cast("string"), F.array_join(F.transform(cells, F.hex), ","))


def _neighbours(documents: DataFrame) -> DataFrame:
    """doc_id, n_chars and the id that follows (_next); the first id follows the last."""
    lengths = documents.groupBy("doc_id").agg(F.max(F.length("text")).alias("_chars"))
    placed = with_positions(lengths, "doc_id", name="_position")
    total = F.lit(placed.count())
    before = placed.select(F.pmod(F.col("_position") - 1, total).alias("_position"), F.col("doc_id").alias("_next"))
    return placed.join(before, "_position").select(F.col("doc_id").alias("_id"), "_chars", "_next")


def compare_versions(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version whose last quarter comes from the next document.

    `documents` needs doc_id and text; further columns are ignored and a missing
    text counts as empty. The next document is the one with the next higher
    doc_id, the first one after the last. Returns one row per input row: doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next (likeness to the edited version and to the next document, 0 to 1).
    Where rows share a doc_id, the smallest text stands for it as a neighbour.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    links = _neighbours(texts)

    # What each document hands to the one before it: the start of its text, and
    # its digests for passages as long as either of the two asks for.
    asked = links.select(
        F.col("_next").alias("_id"), F.col("_id").alias("_before"), F.col("_chars").alias("_before_chars")
    )
    handed = (
        texts.join(asked, F.col("doc_id").eqNullSafe(F.col("_id")))
        .withColumn("_least", F.greatest(passage_chars(F.length("text")), passage_chars(F.col("_before_chars"))))
        .groupBy("_before").agg(F.min(F.struct(
            F.expr("left(text, _before_chars div 4)").alias("head"), F.col("_least").alias("least"),
            passage_digests(F.col("text"), F.col("_least")).alias("digests"),
        )).alias("_following"))
    )
    own = (
        texts.join(handed, F.col("doc_id").eqNullSafe(F.col("_before")))
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .withColumn("_edited", F.expr("concat(left(text, int(n_chars - n_chars div 4)), left(_following.head, int(n_chars div 4)))"))
        .withColumn("_least", passage_chars(F.col("n_chars")))
        .withColumn("_edited_least", passage_chars(F.length("_edited")))
        .select(
            "doc_id", "n_chars", F.sha2("_edited", 256).alias("edited_sha256"), "_least", "_edited_least",
            F.col("_following.digests").alias("_next"),
            passage_digests(F.col("text"), F.col("_least")).alias("_own"),
            passage_digests(F.col("_edited"), F.col("_edited_least")).alias("_new"),
            # Versions whose passages differ in length are compared at the longer one.
            F.when(F.col("_least") < F.col("_edited_least"), passage_digests(F.col("text"), F.col("_edited_least"))).alias("_own_coarse"),
            F.when(F.col("_least") > F.col("_edited_least"), passage_digests(F.col("_edited"), F.col("_least"))).alias("_new_coarse"),
            F.when(F.col("_least") < F.col("_following.least"), passage_digests(F.col("text"), F.col("_following.least"))).alias("_own_next"),
        )
    )
    pairs = own.select(
        "*", digest_table(F.col("_own")).alias("_table"), digest_table(F.col("_new")).alias("_new_table"),
        F.coalesce("_own_coarse", "_own").alias("_a"), F.coalesce("_new_coarse", "_new").alias("_b"),
        F.coalesce("_own_next", "_own").alias("_c"),
    )
    tables = pairs.select(
        "*",
        F.when(F.col("_own_coarse").isNull(), F.col("_table")).otherwise(digest_table(F.col("_a"))).alias("_a_table"),
        F.when(F.col("_new_coarse").isNull(), F.col("_new_table")).otherwise(digest_table(F.col("_b"))).alias("_b_table"),
        F.when(F.col("_own_next").isNull(), F.col("_table")).otherwise(digest_table(F.col("_c"))).alias("_c_table"),
        digest_table(F.col("_next")).alias("_next_table"),
    )
    near = lambda a, b, a_table, b_table: likeness(
        differing_digests(F.col(a), F.col(b), F.col(a_table), F.col(b_table)), F.col(a), F.col(b)
    )
    return tables.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint_text(F.col("_least"), F.col("_table")).alias("fingerprint"),
        fingerprint_text(F.col("_edited_least"), F.col("_new_table")).alias("edited_fingerprint"),
        near("_a", "_b", "_a_table", "_b_table").alias("near_edited"),
        near("_c", "_next", "_c_table", "_next_table").alias("near_next"),
    )


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints and likenesses of every stored document."""
    return compare_versions(spark.read.parquet(f"{tables_dir}/documents.parquet"))
