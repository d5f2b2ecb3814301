"""Keys that tell stored rows apart when ids are missing or shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spells.plans.workspace import materialize


def with_row_keys(spark: SparkSession, docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a 64-bit key for every row as column ``name``, the same at every read.

    The key is a hash of doc_id and text. Only rows that repeat both are stored first, so
    that each gets a number to hash as well; the texts of all others are not written again.
    """
    keyed = docs.withColumn(name, F.xxhash64(F.col("doc_id").cast("string"), F.col("text").cast("string")))
    repeated = materialize(spark, keyed.groupBy(name).count().where("count > 1").select(name), "row-keys")
    if repeated.isEmpty():
        return keyed
    copies = keyed.join(repeated, name, "left_semi").select(*docs.columns, name)
    copies = copies.withColumn(name, F.xxhash64(name, F.monotonically_increasing_id()))
    single = keyed.join(repeated, name, "left_anti").select(*docs.columns, name)
    return single.union(materialize(spark, copies, "row-keys"))
