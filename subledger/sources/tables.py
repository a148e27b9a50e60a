"""Reading the stored tables with fixed schemas.

Each table is one Parquet dataset named `<name>.parquet` under a folder. A
table that has not been created yet reads as an empty DataFrame with its
schema, so jobs never have to special-case a fresh installation.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_path(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Reads Parquet at `path` with `schema`; None when nothing exists there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND" or "Path does not exist" in str(err):
            return None
        raise


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """One stored table with its fixed schema; empty when the table does not exist."""
    schema = schema or schemas.TABLES[name]
    df = read_path(spark, table_path(root, name), schema)
    return df if df is not None else spark.createDataFrame([], schema)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return read_path(spark, table_path(root, name), schemas.TABLES[name]) is not None


def load_tables(spark: SparkSession, root: str, names=schemas.CORE_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def load_billing_tables(spark: SparkSession, root: str, register: bool = True) -> DataFrame:
    """Reads plans, customers, bills, ledger_entries and expenses with fixed schemas.

    Registers each typed table as a temporary view under its name for later SQL,
    and returns one row per table: table_name and the number of rows read
    (repeated rows counted).
    """
    tables = load_tables(spark, root)
    counts = None
    for name, df in tables.items():
        if register:
            df.createOrReplaceTempView(name)
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts
