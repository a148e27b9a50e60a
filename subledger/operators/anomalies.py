"""Postings that look like typing errors or fraud, judged by what is usual for their like.

The logarithm of an amount is compared with what most similar postings show: of
the same payer and kind where enough are known, else of the same method and kind,
else of the kind. An extra zero then stands out at any price level. Median and outer
tenths come from mergeable sketches, so a payer with very many postings is summed
up before the shuffle. A few wild amounts don't move them, while two people of one
name, or a change of plan, widen what counts as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ledger import distinct_entries
from ..functions.text import strip_text

LEVELS = {"payer": ["kind", "payer"], "method": ["kind", "method"], "kind": ["kind"]}  # narrowest first
LEAST_SEEN = 12  # postings that show what is usual
LEAST_SPREAD = 0.2  # of the logarithm; fixed prices have no spread of their own
UNUSUAL = 4.0  # spreads from the median
MANY = 100_000  # similar postings that are too many for one task
_TENTHS = 2.563  # distance between the outer tenths of a normal distribution, in standard deviations


def _plain(column: str) -> Column:
    return F.upper(strip_text(column))


def _usual(postings: DataFrame, level: str) -> DataFrame:
    """The median and spread of the amounts at a level, where enough postings show them."""
    keys = LEVELS[level]
    tenths = F.percentile_approx(F.ln("amount"), [0.1, 0.5, 0.9])
    known = postings.where("amount > 0").dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), tenths.alias("_q"))
    return known.where(F.col("_n") >= LEAST_SEEN).select(*keys, "_n", F.struct(
        F.lit(level).alias("level"), F.col("_q")[1].alias("median"),
        F.greatest((F.col("_q")[2] - F.col("_q")[0]) / _TENTHS, F.lit(LEAST_SPREAD)).alias("spread"),
    ).alias("_found"))


def _with_usual(postings: DataFrame, usual: DataFrame, keys: list[str]) -> DataFrame:
    """Fills `_usual` from `usual` where no narrower level did.

    What holds for MANY similar postings goes to every task, which is at most one row
    for each MANY postings. Only the others are shuffled by their keys; postings that
    need no match any more, or have no key, are spread over all tasks.
    """
    frequent = usual.where(F.col("_n") >= MANY).select(*keys, F.col("_found").alias("_frequent"))
    rare = usual.where(F.col("_n") < MANY).select(*keys, F.lit(0).cast("bigint").alias("_apart"), F.col("_found").alias("_rare"))
    known = postings.join(F.broadcast(frequent), keys, "left").withColumn("_usual", F.coalesce("_usual", "_frequent"))
    settled = F.col("_usual").isNotNull()
    for key in keys:
        settled = settled | F.col(key).isNull()
    apart = F.when(settled, F.xxhash64("source", "id").bitwiseOR(F.lit(1))).otherwise(F.lit(0))
    return known.withColumn("_apart", apart).join(rare, [*keys, "_apart"], "left").withColumn(
        "_usual", F.coalesce("_usual", "_rare")
    ).drop("_frequent", "_apart", "_rare")


def _against_bills(entries: DataFrame, bills: DataFrame) -> DataFrame:
    """Adds billed (the amount of the bill an entry pays) and again (an earlier entry pays the same bill)."""
    linked = entries.where("bill_id is not null")
    first = linked.groupBy("bill_id").agg(F.min("id").alias("_first"))
    billed = bills.select(F.col("id").alias("bill_id"), F.col("amount").alias("billed"))
    known = linked.join(first, "bill_id").join(billed, "bill_id", "left").withColumn("again", F.col("id") > F.col("_first")).drop("_first")
    # Entries without a bill stay out of the joins, where they would all meet in one task.
    return known.unionByName(entries.where("bill_id is null"), allowMissingColumns=True)


def unusual_postings(ledger: DataFrame, expenses: DataFrame, bills: DataFrame) -> DataFrame:
    """Ledger entries and expenses that need a second look, each once, with the reasons.

    Columns: source (the table), id, kind, payer, method, amount; usual_amount, the
    median of similar postings, and compared_with, what makes them similar (payer,
    method or kind; both null where too few are known); deviation, how many spreads
    the amount is from it; reasons, any of `amount` (far from usual), `not positive`,
    `not as billed` and `posted again`. Postings without an amount aren't judged by
    it. Kinds, payers and methods are compared without case and outer spaces.
    """
    entries = distinct_entries(ledger, "type", "category", "customer", "payment_method", "amount", "bill_id").select(
        F.lit("ledger_entries").alias("source"), "id", F.concat_ws(" / ", _plain("type"), _plain("category")).alias("kind"),
        _plain("customer").alias("payer"), _plain("payment_method").alias("method"), "amount", "bill_id",
    )
    spent = expenses.select(
        F.lit("expenses").alias("source"), "id", F.concat_ws(" / ", F.lit("EXPENSE"), _plain("category")).alias("kind"),
        F.lit(None).cast("string").alias("payer"), _plain("payment_method").alias("method"), "amount",
    )
    postings = _against_bills(entries, bills).drop("bill_id").unionByName(spent, allowMissingColumns=True).checkpoint()
    judged = postings.withColumn("_usual", F.lit(None).cast("struct<level: string, median: double, spread: double>"))
    for level, keys in LEVELS.items():
        judged = _with_usual(judged, _usual(postings, level).checkpoint(), keys)
    judged = judged.withColumn(
        "deviation", F.when(F.col("amount") > 0, F.abs(F.ln("amount") - F.col("_usual.median")) / F.col("_usual.spread"))
    )
    reasons = F.array_compact(F.array(
        F.when(F.col("deviation") >= UNUSUAL, "amount"), F.when(F.col("amount") <= 0, "not positive"),
        F.when(F.col("amount") != F.col("billed"), "not as billed"), F.when(F.col("again"), "posted again"),
    ))
    return judged.withColumn("reasons", reasons).where(F.size("reasons") > 0).select(
        "source", "id", "kind", "payer", "method", "amount", F.exp("_usual.median").cast("decimal(18,2)").alias("usual_amount"),
        F.col("_usual.level").alias("compared_with"), "deviation", "reasons",
    )
