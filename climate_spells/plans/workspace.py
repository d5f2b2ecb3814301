"""Where jobs put the tables they write when the caller names no target.

Jobs write into the shared folder that the cluster names in ``spark.checkpoint.dir``
(reachable from every executor, unlike a machine-local temporary folder). Each run gets
its own fresh sub-folder, so a job never replaces files it did not write itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_SUBDIR = "climate_spells"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{WORK_SUBDIR}/{job}-{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as a table in a fresh folder and read it back.

    For a result that several branches of one plan read: it is computed once, and its
    lineage is cut, so a lost executor recomputes from the table, not from the inputs.
    """
    path = f"{new_run_dir(spark, job)}/staged"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
