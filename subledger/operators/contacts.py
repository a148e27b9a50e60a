"""Households and duplicate records: customers linked through a shared phone or e-mail.

Customers and contact keys form a bipartite graph; groups are its connected
components. Components are found by iterated minimum-label propagation
(customer -> key -> customer) with pointer jumping (a customer also takes its
label's label). No pairs of customers are produced. A key's minimum is combined
before it is shuffled, and the members of a key or label that very many share are
dealt over HOT_SHARES parts, each with its own copy of what the key or label
gives them, so no task holds them all. Each round's labels are checkpointed to the session's checkpoint
folder to cut lineage; rounds continue until no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_text

HOT_KEYS = 1000  # a key with more than this fraction of all memberships is dealt over several parts
HOT_SHARES = 64
MIN_HOT_MEMBERS = 1000


def contact_keys(customers: DataFrame) -> DataFrame:
    """(id, key) for each usable phone key (last 10 digits) and e-mail key (stripped, lower-cased, with @)."""
    digits = F.regexp_replace("phone", "[^0-9]", "")
    phone_key = F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))
    email = F.lower(strip_text("email"))
    email_key = F.when((email != "") & email.contains("@"), email)
    keys = customers.select(
        "id",
        F.array(
            F.concat(F.lit("p:"), phone_key),
            F.concat(F.lit("e:"), email_key),
        ).alias("_keys"),
    )
    return keys.select("id", F.explode("_keys").alias("key")).where(F.col("key").isNotNull())


def _hot_values(rows: DataFrame, name: str, least: int) -> list:
    """Values of a column that more than `least` rows have."""
    return [r[0] for r in rows.groupBy(name).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > least).select(name).collect()]


def _copied(rows: DataFrame, name: str, hot: list) -> DataFrame:
    """`rows`, one for each `name`, with a copy for every share over which a hot one's members are dealt."""
    shares = F.when(F.col(name).isin(hot), F.sequence(F.lit(0), F.lit(HOT_SHARES - 1))).otherwise(F.array(F.lit(0)))
    return rows.withColumn("_share", F.explode(shares) if hot else F.lit(0))


def _dealt(members: DataFrame, name: str, hot: list) -> DataFrame:
    """`members` with the share of their `name` that they belong to."""
    share = F.when(F.col(name).isin(hot), F.pmod(F.hash("id"), F.lit(HOT_SHARES))).otherwise(0)
    return members.withColumn("_share", share if hot else F.lit(0))


def connected_labels(memberships: DataFrame) -> DataFrame:
    """(id, label): the smallest id reachable through shared keys, for every id with a key."""
    memberships = memberships.select("id", "key").checkpoint()
    # Fewer than HOT_KEYS values can each hold more than that share of all rows, so lists of them stay short.
    least = max(memberships.count() // HOT_KEYS, MIN_HOT_MEMBERS)
    hot = _hot_values(memberships, "key", least)
    # A key with one member links nobody.
    linking_keys = memberships.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    linking = _dealt(memberships, "key", hot).join(_copied(linking_keys, "key", hot), ["key", "_share"]).select(
        "id", "key", "_share"
    ).checkpoint()
    jumped = memberships.select("id").distinct().select("id", F.col("id").alias("label"), F.col("id").alias("_old")).checkpoint()
    while True:
        key_min = linking.join(jumped, "id").groupBy("key").agg(F.min("label").alias("label"))
        reached = linking.join(_copied(key_min, "key", hot), ["key", "_share"]).select("id", "label", F.lit(None).alias("_old"))
        new = jumped.unionByName(reached).groupBy("id").agg(F.min("label").alias("label"), F.min("_old").alias("_old")).checkpoint()
        labels = new.drop("_old")
        if new.where(F.col("label") != F.col("_old")).isEmpty():
            return labels
        # Pointer jumping: take the label of one's label, which halves long chains each round.
        hot_labels = _hot_values(labels, "label", least)
        parents = _copied(labels.select(F.col("id").alias("label"), F.col("label").alias("_pl")), "label", hot_labels)
        jumped = _dealt(labels, "label", hot_labels).join(parents, ["label", "_share"]).select(
            "id", F.col("_pl").alias("label"), F.col("label").alias("_old")
        )


def shared_contact_groups(customers: DataFrame) -> DataFrame:
    """customer_id, group_id (smallest id in the group) and group_size, for groups of two or more."""
    labels = connected_labels(contact_keys(customers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    return labels.join(sizes, "label").select(
        F.col("id").alias("customer_id"), F.col("label").alias("group_id"), "group_size"
    )


def customer_merge_candidates(customers: DataFrame) -> DataFrame:
    """Records of one contact group under the same name, case and white space aside, that may be one person.

    One row per record in a set of two or more: customer_id, group_id, set_id (the
    smallest id in the set), name_key and records (how many the set has).
    """
    name_key = F.lower(F.trim(F.regexp_replace("name", r"(?U)\s+", " ")))
    named = (
        shared_contact_groups(customers).drop("group_size")
        .join(customers.select(F.col("id").alias("customer_id"), name_key.alias("name_key")), "customer_id")
        .where("name_key != ''")
    )
    sets = named.groupBy("group_id", "name_key").agg(
        F.min("customer_id").alias("set_id"), F.count(F.lit(1)).alias("records")
    ).where("records > 1")
    return named.join(sets, ["group_id", "name_key"]).select("customer_id", "group_id", "set_id", "name_key", "records")
