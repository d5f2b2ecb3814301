"""Structured Streaming upkeep of the daily series and of the published waves.

Landed rows arrive as files in a landing folder and are read with ``readStream``. Each
micro-batch is applied in ``foreachBatch`` with the same merge as the batch jobs:

* the series is stored bucketed by a hash of the station; a micro-batch rewrites only
  the buckets of its stations, keeping per (station, date) the highest ranked of the
  stored row and the batch's rows (rank: loaded_at, source_file, line_no);
* the waves are stored with the same bucketing; a micro-batch re-detects both kinds for
  exactly the stations it touched, from their merged series, and rewrites those
  stations' buckets with the other stations' waves carried over. A late or corrected
  day therefore extends, splits, merges or removes (retracts) that station's waves.

The per-station state between batches is the stored series itself. The streaming
checkpoint records which files each batch read; the merge is idempotent (re-applying rows
never changes the winner), so a batch replayed after a stop changes nothing, and a new
checkpoint on an existing target reads everything again and loses nothing.

Scale: a micro-batch costs the buckets it touches (one station's series is bounded by
its calendar days), not the size of the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from climate_spells import schemas
from climate_spells.operators.observations import clean_with_lineage
from climate_spells.operators.waves import find_published_waves
from climate_spells.plans.refresh import STORED_SERIES, merge_rows, series_table
from climate_spells.sources.tables import (
    BUCKET,
    bucket_count,
    read_bucketed,
    replace_buckets,
    station_bucket,
)

# Landed files that one micro-batch takes at most; the rest follow in the next ones.
MAX_FILES_PER_TRIGGER = 1000


def landed_row_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Landed rows as a stream, files taken oldest first."""
    return (
        spark.readStream.schema(schemas.LANDING)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
        .select(*schemas.LANDING.fieldNames())
    )


def current_waves(spark: SparkSession, waves_path: str) -> DataFrame:
    """The maintained waves (placeholder rows of emptied buckets left out)."""
    table = read_bucketed(spark, waves_path, schemas.PUBLISHED_WAVES)
    return table.where(F.col("kind").isNotNull()).select(*schemas.PUBLISHED_WAVES.fieldNames())


def apply_series_batch(spark: SparkSession, rows: DataFrame, target: str, buckets: int | None = None) -> None:
    """Merge one micro-batch into ``<target>/series``."""
    merge_rows(spark, rows, f"{target}/series", buckets)


def apply_wave_batch(spark: SparkSession, rows: DataFrame, target: str, buckets: int | None = None) -> None:
    """Merge one micro-batch into the series, then re-detect the touched stations."""
    touched = merge_rows(spark, rows, f"{target}/series", buckets)
    if touched:
        count = bucket_count(spark, f"{target}/series")
        stations = clean_with_lineage(rows).select("station").distinct()
        series = read_bucketed(spark, f"{target}/series", STORED_SERIES, touched).join(stations, "station", "left_semi")
        redetected = find_published_waves(series.select(*schemas.DAILY_SERIES.fieldNames()))
        kept = (
            read_bucketed(spark, f"{target}/waves", schemas.PUBLISHED_WAVES, touched)
            .where(F.col("kind").isNotNull())
            .join(stations, "station", "left_anti")
            .select(*schemas.PUBLISHED_WAVES.fieldNames())
        )
        # One placeholder row per touched bucket, so a bucket whose waves were all
        # retracted is still replaced; readers drop rows without a kind.
        placeholders = spark.createDataFrame([(b,) for b in touched], f"{BUCKET} int").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.PUBLISHED_WAVES.fields], BUCKET
        )
        new_waves = kept.unionByName(redetected).withColumn(BUCKET, station_bucket("station", count)).unionByName(placeholders)
        replace_buckets(new_waves, f"{target}/waves", count)


def _applying(apply, spark: SparkSession, target: str, buckets: int | None):
    """The ``foreachBatch`` function: the micro-batch is read several times (touched
    buckets, merge, stations), so it is cached for the batch and released after it."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            apply(spark, batch, target, buckets)
        finally:
            batch.unpersist()

    return run


def _run(
    stream: DataFrame, apply, spark: SparkSession, target: str, checkpoint: str, buckets: int | None
) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(_applying(apply, spark, target, buckets))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def upsert_series_stream(
    spark: SparkSession, stream: DataFrame, target: str, checkpoint: str, buckets: int | None = None
) -> StreamingQuery:
    """Start maintaining ``<target>/series`` from a stream of landed rows."""
    return _run(stream, apply_series_batch, spark, target, checkpoint, buckets)


def detect_waves_stream(
    spark: SparkSession, stream: DataFrame, target: str, checkpoint: str, buckets: int | None = None
) -> StreamingQuery:
    """Start maintaining ``<target>/waves`` (both kinds) from a stream of landed rows."""
    return _run(stream, apply_wave_batch, spark, target, checkpoint, buckets)


def maintained_series(spark: SparkSession, target: str) -> DataFrame:
    return series_table(spark, f"{target}/series")


def maintained_waves(spark: SparkSession, target: str) -> DataFrame:
    return current_waves(spark, f"{target}/waves")


def run_series_upkeep(
    spark: SparkSession,
    landing_dir: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
    buckets: int | None = None,
) -> DataFrame:
    """Process every landed file available now into the series; return the series."""
    query = upsert_series_stream(spark, landed_row_stream(spark, landing_dir, max_files_per_trigger), target, checkpoint, buckets)
    query.awaitTermination()
    return maintained_series(spark, target)


def run_wave_upkeep(
    spark: SparkSession,
    landing_dir: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
    buckets: int | None = None,
) -> DataFrame:
    """Process every landed file available now into the waves; return the waves."""
    query = detect_waves_stream(spark, landed_row_stream(spark, landing_dir, max_files_per_trigger), target, checkpoint, buckets)
    query.awaitTermination()
    return maintained_waves(spark, target)
