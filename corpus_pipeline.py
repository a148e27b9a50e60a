"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, tables_dir) and works on everything the stage
before it kept. `run` writes each stage's documents as Parquet under
spark.checkpoint.dir and reads them again, so a lost executor costs one stage's
tasks and never the chain.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.byte_bpe import encode_documents
from subledger.llm.mixture import mixed_documents
from subledger.llm.near_duplicates import one_of_each
from subledger.llm.personal_data import redact_documents
from subledger.llm.quality_classifier import sound_documents


BATCH_ROWS = 1000


def _short_batches(spark: SparkSession) -> None:
    """Python workers get this many documents at a time; whole texts are large, and a batch is held in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents the quality classifier accepts."""
    _short_batches(spark)
    return sound_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    _short_batches(spark)
    return one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars following the new text."""
    _short_batches(spark)
    clean = redact_documents(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    _short_batches(spark)
    return encode_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixture", mix_to_weights),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the stored documents; returns what the last one makes."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{root}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
