"""Batches of add / update / delete requests applied as if one at a time in seq order.

Replaying requests one by one does not scale, so each batch is resolved with set
operations. A row's life in the batch is an interval of seq numbers: an existing
row is alive from the start, a new row from the seq of its add; it dies at the
first delete that reaches it while alive. With that interval per id:

* an update or delete succeeds exactly when its seq falls inside the interval;
* the final value of a surviving row is its last successful update (max_by on seq);
* new ids are the high-water mark plus the rank of the add among valid adds.

All steps are joins and aggregations keyed by id, with partial aggregation, so
a heavily edited id never gathers its requests in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ids import assign_ids, high_water_mark
from ..functions.text import is_blank, literal, parse_money, parse_ymd, to_datetime
from ..schemas import CUSTOMERS, EXPENSES
from .validation import customer_error_basic, expense_error

_OUTCOME_COLUMNS = ["seq", "op", "outcome", "error", "id"]


def _resolve(
    table: DataFrame,
    requests: DataFrame,
    add_values: dict[str, Column],
    update_values: dict[str, Column],
    columns: list[str],
    base_id: Column | int | None = None,
    refused_ids: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Applies validated add/update/delete requests (with an `error` column) to `table`.

    Returns (outcomes, new_table). `refused_ids` lists each id whose deletion is
    refused whatever its state, after the request `since` or, where that is null, always.
    """
    base = high_water_mark(table) if base_id is None else base_id
    op = F.col("op")
    valid = F.col("error").isNull()

    adds = requests.where((op == "add") & valid)
    added = assign_ids(adds, "seq", base, "_new_id")

    targeted = requests.where(op.isin("update", "delete") & F.col("id").isNotNull())
    ref_ids = targeted.select("id").distinct()
    born = table.select("id").join(ref_ids, "id", "left_semi").select("id", F.lit(None).cast("bigint").alias("born"))
    born = born.unionByName(
        added.select(F.col("_new_id").alias("id"), F.col("seq").alias("born")).join(ref_ids, "id", "left_semi")
    )

    deletes = targeted.where(op == "delete").select("seq", "id")
    if refused_ids is not None:
        flags = refused_ids.select("id", "since", F.lit(True).alias("_listed"))
        refused = F.col("_listed").isNotNull() & (F.col("since").isNull() | (F.col("seq") > F.col("since")))
        deletes = deletes.join(flags, "id", "left").withColumn("_refused", refused)
    else:
        deletes = deletes.withColumn("_refused", F.lit(False))

    deaths = (
        deletes.where(~F.col("_refused"))
        .join(born, "id", "inner")
        .where(F.col("born").isNull() | (F.col("seq") > F.col("born")))
        .groupBy("id")
        .agg(F.min("seq").alias("death"))
    )
    # Each referenced id's life interval; small (bounded by the batch) and read by every output.
    life = born.join(deaths, "id", "left").checkpoint()

    t = targeted.join(life.withColumn("_known", F.lit(True)), "id", "left")
    if refused_ids is not None:
        t = t.join(flags, "id", "left").withColumn("_refused", refused)
    else:
        t = t.withColumn("_refused", F.lit(None).cast("boolean"))
    # Every targeted request with its id's life interval: read by the outcomes and the updates.
    t = t.checkpoint()
    seq = F.col("seq")
    alive = (
        F.coalesce("_known", F.lit(False))
        & (F.col("born").isNull() | (seq > F.col("born")))
        & (F.col("death").isNull() | (seq < F.col("death")))
    )
    is_delete = op == "delete"
    outcome = (
        F.when(~is_delete & ~valid, "invalid")
        .when(~is_delete & alive, "updated")
        .when(is_delete & F.coalesce("_refused", F.lit(False)), "refused")
        .when(is_delete & F.col("death").eqNullSafe(seq), "deleted")
        .otherwise("not_found")
    )
    target_out = t.select("seq", "op", outcome.alias("outcome"), F.when(~is_delete, F.col("error")).alias("error"), "id")

    add_out = requests.where(op == "add").join(added.select("seq", "_new_id"), "seq", "left").select(
        "seq", "op", F.when(valid, "added").otherwise("invalid").alias("outcome"), "error",
        F.col("_new_id").alias("id"),
    )
    other = requests.where(
        ~op.isin("add", "update", "delete") | (op.isin("update", "delete") & F.col("id").isNull())
    ).select(
        "seq", "op",
        F.when(op.isin("update") & ~valid, "invalid").when(op.isin("update", "delete"), "not_found")
        .otherwise("invalid").alias("outcome"),
        F.when(op.isin("update", "delete"), F.col("error")).otherwise(F.coalesce("error", F.lit("Unknown operation"))).alias("error"),
        "id",
    )
    outcomes = add_out.unionByName(target_out).unionByName(other)

    # The last successful update of each id wins; all fields are overwritten, NULLs included.
    ups = t.where((op == "update") & valid & alive)
    fields = list(update_values)
    last = ups.select("id", "seq", F.struct(*[update_values[c].alias(c) for c in fields]).alias("_v")).groupBy(
        "id"
    ).agg(F.max_by("_v", "seq").alias("_v"))

    new_rows = added.select(F.col("_new_id").alias("id"), *[add_values[c].alias(c) for c in columns if c != "id"])
    current = table.select(*columns).unionByName(new_rows)
    died = life.where(F.col("death").isNotNull()).select("id")
    survivors = current.join(died, "id", "left_anti")
    j = survivors.join(last.withColumn("_hit", F.lit(True)), "id", "left")
    hit = F.coalesce("_hit", F.lit(False))
    new_table = j.select(
        *[
            F.when(hit, F.col(f"_v.{c}")).otherwise(F.col(c)).alias(c) if c in update_values else F.col(c)
            for c in columns
        ]
    )
    return outcomes.select(*_OUTCOME_COLUMNS), new_table


def customer_maintenance(
    customers: DataFrame, customer_requests: DataFrame, bills: DataFrame, base_id: Column | int | None = None,
    billed_later: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Applies customer add/update/delete requests; returns (outcomes, new customers table).

    Adds and updates are validated untrimmed; a delete is refused while any bill
    names the customer id (even for a missing customer). `billed_later` has the ids
    that get their first bill meanwhile and the request, `since`, that makes it.
    """
    req = customer_requests.withColumn(
        "error", F.when(F.col("op").isin("add", "update"), customer_error_basic())
    )
    values = {
        "name": F.col("name"),
        "phone": F.col("phone"),
        "email": F.col("email"),
        "address": F.col("address"),
        "plan_name": F.col("plan_name"),
        "monthly_amount": parse_money("amount"),
    }
    add_values = {**values, "status": F.coalesce("status", F.lit("ACTIVE"))}
    update_values = {**values, "status": F.col("status")}
    # Only the ids some delete names matter: a semi join keeps the bill scan to one column and
    # the distinct collapses the reseller's many bills map-side.
    deletes = customer_requests.where((F.col("op") == "delete") & F.col("id").isNotNull()).select("id").distinct()
    billed = bills.select(F.col("customer_id").alias("id")).join(deletes, "id", "left_semi").distinct()
    billed = billed.withColumn("since", F.lit(None).cast("long"))
    if billed_later is not None:
        billed = billed.unionByName(billed_later.join(billed, "id", "left_anti"))
    billed = billed.checkpoint()
    return _resolve(
        customers, req, add_values, update_values, [f.name for f in CUSTOMERS.fields], base_id, billed
    )


def expense_maintenance(
    expenses: DataFrame, expense_requests: DataFrame, as_of, base_id: Column | int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Applies expense add/update/delete requests; returns (outcomes, new expenses table).

    An add with an empty date is dated as_of; created_at is as_of, which may be a
    column of the requests. An update keeps
    created_at and sets an empty or unparseable date to NULL. Ids are never reused
    when `base_id` carries the table's high-water mark.
    """
    now = as_of if isinstance(as_of, Column) else literal(to_datetime(as_of))
    req = expense_requests.withColumn("error", F.when(F.col("op").isin("add", "update"), expense_error()))
    common = {
        "category": F.col("category"),
        "description": F.col("description"),
        "amount": parse_money("amount"),
        "payment_method": F.col("payment_method"),
    }
    add_values = {
        **common,
        "expense_date": F.when(is_blank("expense_date"), now.cast("date")).otherwise(parse_ymd("expense_date")),
        "created_at": now,
    }
    update_values = {**common, "expense_date": parse_ymd("expense_date")}
    return _resolve(expenses, req, add_values, update_values, [f.name for f in EXPENSES.fields], base_id)
