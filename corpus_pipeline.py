"""Prepare a corpus for training: from raw documents to packed sequences of tokens.

Each stage takes (spark, docs, data_dir) and returns the documents that it keeps; the last
returns the pieces of the packed sequences. ``run`` writes every stage's result as a table
and reads it again for the next, so a stage that fails can start from what is stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spells.llm import decontamination, line_dedup, packing, simhash, tokens, toxicity
from climate_spells.llm.row_keys import with_row_keys
from climate_spells.plans.workspace import materialize


def _drop(spark: SparkSession, docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``find`` returns.

    ``find`` sees a key of each row as its doc_id, so rows that share an id, or have
    none, are judged one by one.
    """
    names = docs.columns
    keyed = with_row_keys(spark, docs, "_row")
    rejected = find(keyed.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"))
    return keyed.join(materialize(spark, rejected, "rejected"), "_row", "left_anti").select(names)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic by the labelled examples."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~toxicity.held_out())
    index = toxicity.learn(spark, docs, labels)
    return _drop(spark, docs, lambda rows: toxicity.score_toxicity(spark, rows, index).where("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of repeated lines, and documents of which nothing is left."""
    left = line_dedup.dedup_lines(spark, docs).where("n_removed = 0 or text rlike '[^ \\\\t\\\\n\\\\x0B\\\\f\\\\r]'")
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return left.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _drop(spark, docs, lambda rows: simhash.near_duplicates(spark, rows).where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _drop(spark, docs, lambda rows: decontamination.find_test_passages(spark, rows, benchmark).where("size(hit_from) > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences, with their token ids."""
    return packing.pack_documents(spark, docs, tokens.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
