"""A folder of table versions with all-or-nothing publishing.

Parquet tables cannot be updated in place, and a job that changes two tables
(settlement writes bills and the ledger) must never expose one without the
other. Each job therefore writes new versions into fresh attempt folders and
then publishes them with one small manifest naming every table's current
folder. Readers follow the newest manifest only, so:

* partial output of a stopped job is never visible (it was never published);
* a restarted job starts from the last published tables and, because ids and
  timestamps are derived from the inputs and `as_of`, writes the same tables;
* nothing is overwritten, so a path being read is never replaced.

Layout under the store root::

    _published/v=<n>/part-*.json              one row per folder: name, path, high_water
    data/<table>/<attempt>/                   a report or segment written by a job
    data/<table>/<attempt>/part=<part>/       one part of a table that changes in place

Bills are parted by month, other tables by ranges of ids, so a change rewrites the
parts it names and leaves the others where they are.

The manifest is written by Spark as a single file per version, which appears
whole or not at all, with errorifexists, which also rejects a second publisher of
the same version.
Unpublished attempt folders are left in place for inspection; they are never
read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..sources.tables import read_path, table_path

MANIFEST = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("high_water", T.LongType()),
])


PART_IDS = 1 << 20  # ids in one part of a table that is parted by id
MONTHLY = ("bills", "base_bills")
_FOLDER = "/part="


def part_of(name: str, key: str = "id") -> Column:
    """The part of table `name` that the current row belongs to."""
    if name in MONTHLY:
        month = F.col("bill_month")
        return F.coalesce(F.when(month.rlike(r"\A[0-9]{4}-[0-9]{2}\z"), F.concat(F.lit("month-"), month)), F.lit("undated"))
    return F.coalesce(F.concat(F.lit("ids-"), F.expr(f"{key} div {PART_IDS}").cast("string")), F.lit("unnumbered"))


class TableStore:
    """Versioned tables under `root`, published together through manifests."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current = None

    # ------------------------------------------------------------ reading

    def published(self) -> tuple[int, dict[str, tuple[list[str], int | None]]]:
        """(version, {table: (paths, high_water)}) of the newest complete manifest; (0, {}) if none.

        A table may consist of several folders (an append-only table grows by
        publishing new segments); its rows are the union of them.
        """
        if self._current is None:
            self._current = self._read_published()
        return self._current

    def _newest_version(self) -> int:
        """The highest version whose manifest file is in place; 0 if there is none. Reads file names only."""
        try:
            files = self.spark.read.schema(MANIFEST).json(f"{self.root}/_published").inputFiles()
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND" or "does not exist" in str(err):
                return 0
            raise
        return max((int(f.rsplit("/", 2)[1].removeprefix("v=")) for f in files), default=0)

    def _read_published(self) -> tuple[int, dict[str, tuple[list[str], int | None]]]:
        version = self._newest_version()
        if not version:
            return 0, {}
        rows = self.spark.read.schema(MANIFEST).json(f"{self.root}/_published/v={version}").collect()
        tables: dict[str, tuple[list[str], int | None]] = {}
        for r in sorted(rows, key=lambda r: (r["name"], r["path"] or "")):
            if r["name"] == "":
                continue
            paths, hw = tables.get(r["name"], ([], None))
            if r["path"] is not None:
                paths.append(r["path"])
            tables[r["name"]] = (paths, r["high_water"] if r["high_water"] is not None else hw)
        return version, tables

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The published version of a table (empty with its schema if never published)."""
        _, tables = self.published()
        schema = schema or schemas.TABLES[name]
        if not tables.get(name, ([], None))[0]:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*tables[name][0])

    def read_report(self, name: str) -> DataFrame:
        """A published job report (schema taken from its files)."""
        _, tables = self.published()
        return self.spark.read.parquet(*tables[name][0])

    def split(
        self,
        name: str,
        where: Column | None = None,
        keys: DataFrame | None = None,
        key: str = "id",
        schema: T.StructType | None = None,
    ) -> tuple[DataFrame, list[str]]:
        """The rows of every part that holds a row to change, and the folders of the other parts.

        A part is touched if rows matching `where` lie in it, or rows whose `key` is in
        `keys`. For a table parted by id the keys tell their parts; for bills their months
        are looked up. A job rewrites the returned rows with `stage_parts` and publishes
        them beside the other folders. Only names of parts travel to the driver. A table
        adopted as it was has no parts yet and is rewritten by its first change.
        """
        schema = schema or schemas.TABLES[name]
        folders = self.published()[1].get(name, ([], None))[0]
        if not folders:
            return self.spark.createDataFrame([], schema), []
        touched = [f for f in folders if _FOLDER not in f]
        if len(touched) < len(folders):
            current, hits = self.read(name, schema), []
            if where is not None:
                hits.append(current.where(where))
            if keys is not None:
                wanted = keys.select(F.col(keys.columns[0]).alias(key)).where(F.col(key).isNotNull())
                hits.append(current.join(wanted, key, "left_semi") if name in MONTHLY else wanted)
            parts = {r[0] for h in hits for r in h.select(part_of(name, key)).distinct().collect()}
            touched += [f for f in folders if _FOLDER in f and f.rsplit(_FOLDER, 1)[1] in parts]
        rows = self.spark.read.schema(schema).parquet(*touched) if touched else self.spark.createDataFrame([], schema)
        return rows, [f for f in folders if f not in touched]

    def high_water(self, name: str) -> int | None:
        """The largest id ever handed out for a table, carried across deletes."""
        return self.published()[1].get(name, ([], None))[1]

    # ------------------------------------------------------------ writing

    def stage(self, name: str, df: DataFrame) -> str:
        """Writes `df` to a fresh attempt folder (never published by itself) and returns its path."""
        path = f"{self.root}/data/{name}/{uuid.uuid4().hex}.parquet"
        df.write.mode("errorifexists").parquet(path)
        return path

    def stage_parts(self, name: str, df: DataFrame, key: str = "id") -> list[str]:
        """Writes rows of a changing table to fresh folders, one per part, and returns their paths.

        Small parts share a task and a large one is split over several.
        """
        path = f"{self.root}/data/{name}/{uuid.uuid4().hex}"
        rows = df.withColumn("part", part_of(name, key)).hint("rebalance", "part").sortWithinPartitions("part", key)
        rows.write.mode("errorifexists").partitionBy("part").parquet(path)
        try:
            parts = self.spark.read.parquet(path).select("part").distinct().collect()
        except AnalysisException as err:
            if err.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return []  # no rows, no parts
        return sorted(f"{path}{_FOLDER}{r[0]}" for r in parts)

    def publish(
        self,
        replace: dict[str, str | list[str]] | None = None,
        append: dict[str, str] | None = None,
        high_water: dict[str, int | None] | None = None,
    ) -> int:
        """Makes staged folders current, all at once; unchanged tables carry over. Returns the new version.

        `replace` makes a folder (or a list of folders) the whole table; `append`
        adds a folder as a new segment of an append-only table.
        """
        version, tables = self.published()
        merged = {name: (list(paths), hw) for name, (paths, hw) in tables.items()}
        for name, path in (replace or {}).items():
            paths = [path] if isinstance(path, str) else list(path)
            merged[name] = (paths, merged.get(name, ([], None))[1])
        for name, path in (append or {}).items():
            paths, hw = merged.get(name, ([], None))
            merged[name] = (paths + [path], hw)
        for name, hw in (high_water or {}).items():
            if hw is not None:
                merged[name] = (merged.get(name, ([], None))[0], hw)
        rows = [(n, p, hw) for n, (paths, hw) in sorted(merged.items()) for p in paths]
        # Tables with no folder (empty) keep their high-water mark on a row without a path;
        # an unnamed row marks the version itself, so even an empty store has a manifest.
        rows += [(n, None, hw) for n, (paths, hw) in sorted(merged.items()) if not paths]
        rows.append(("", None, None))
        new_version = version + 1
        manifest = self.spark.createDataFrame(rows, MANIFEST).coalesce(1)
        while True:
            try:
                manifest.write.mode("errorifexists").json(f"{self.root}/_published/v={new_version}")
                break
            except AnalysisException as err:
                # A version that was never completed belongs to a stopped publisher; a complete one to another job.
                if err.getCondition() != "PATH_ALREADY_EXISTS" or self._read_published()[0] >= new_version:
                    raise
                new_version += 1
        # This instance wrote the version, so it knows it without reading it back.
        self._current = (new_version, {n: (list(p), hw) for n, (p, hw) in merged.items()})
        return new_version

    @classmethod
    def adopt(cls, spark: SparkSession, root: str, source_dir: str, names=schemas.CORE_TABLES) -> TableStore:
        """A store whose first version points at existing tables in `source_dir` (nothing is copied)."""
        store = cls(spark, root)
        present = {}
        for name in names:
            if read_path(spark, table_path(source_dir, name), schemas.TABLES[name]) is not None:
                present[name] = table_path(source_dir, name)
        store.publish(replace=present)
        return store
