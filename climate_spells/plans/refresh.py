"""Landing export files, merging deliveries into the stored series, the daily refresh.

Storage layout under a target folder (all Parquet, all written by Spark jobs):

* ``landing/batch=<id>/`` -- rows appended by one landing run, in the landing-row
  form. A batch becomes visible only when its Spark job commits (task output is
  staged until then), so a stopped run leaves no partial batch behind.
* ``quarantine/batch=<id>/`` -- validation rows of the export files that failed.
* ``series/buckets=<n>/version=<v>/bucket=<b>/`` -- the merged daily series, bucketed by a
  hash of the station, with the delivery rank columns kept so later merges can rank stored
  rows against new ones. A merge writes only the buckets of the stations it touches, as a
  new version that readers see once it is complete.
* ``landed_files/`` -- the manifest of landed export files, and of the landing table's data
  files that it was read from.
* ``merged_files/`` -- the landing table's data files that are merged into the series.

Both logs name data files, not tables, so rows that others add to a given landing table are
picked up by the next refresh.

Merging is idempotent and order-free: a stored row is replaced only by a row ranked
higher by (loaded_at, source_file, line_no), so re-applying a delivery after a stop, or
applying deliveries in another batching, converges to the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climate_spells import schemas
from climate_spells.operators.observations import DELIVERY_RANK, clean_with_lineage, latest_of
from climate_spells.plans.publish import publish_series
from climate_spells.plans.workspace import materialize
from climate_spells.sources import exports
from climate_spells.sources.tables import (
    BUCKET,
    bucket_count,
    newest_versions,
    read_bucketed,
    read_table,
    replace_buckets,
    station_bucket,
    subfolders,
    table_exists,
    write_table,
)

STORED_SERIES = T.StructType(
    schemas.DAILY_SERIES.fields + [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
)

MERGE_LOG = "source_file string, batch string"


def _landed_files(landing: DataFrame) -> DataFrame:
    """Export paths that already have rows in the landing table.

    A source file is a path, or path!member. Either may hold a ``!`` of its own, so every
    start that ends before one counts, and the whole.
    """
    parts = F.split("source_file", "!")
    starts = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "!"))
    return landing.select("source_file").distinct().select(F.explode(starts).alias("path")).distinct()


def landing_rows(members: DataFrame) -> DataFrame:
    """Ingested rows of valid members in landing-row form."""
    raw = exports.ingest_members(members)
    source = F.when(F.col("is_archive"), F.concat_ws("!", "path", "member")).otherwise(F.col("path"))
    return raw.select(
        F.col("STN"),
        F.col("YYYYMMDD"),
        F.col("TN"),
        F.col("TX"),
        *[exports.parse_integer(F.col(c), "int").alias(c) for c in exports.TEXT_FIELDS],
        F.lit(None).cast("int").alias("PG"),
        F.lit(None).cast("int").alias("FG"),
        F.lit(None).cast("string").alias("RMK"),
        source.alias("source_file"),
        F.col("line_no"),
        F.col("modification_time").alias("loaded_at"),
    )


def new_landing_rows(files: DataFrame, landing: DataFrame) -> DataFrame:
    """Landing rows of the export files that have not landed yet."""
    fresh = files.join(_landed_files(landing), "path", "left_anti")
    return landing_rows(exports.export_members(fresh))


LANDED_FILES = "path string, part string"


def data_files(spark: SparkSession, landing_paths: list[str], target: str) -> list[str]:
    """The data files of the landing table: of the given tables and of the landed batches."""
    paths = {p.rstrip("/") for p in [*landing_paths, f"{target}/landing"]}
    found: set[str] = set()
    for path in paths:
        if table_exists(spark, path):
            found.update(spark.read.schema(schemas.LANDING).parquet(path).inputFiles())
    return sorted(found)


def _logged(spark: SparkSession, log_path: str, column: str) -> set[str]:
    if not table_exists(spark, log_path):
        return set()
    return {r[0] for r in spark.read.parquet(log_path).where(f"{column} is not null").select(column).distinct().collect()}


def landed_files(spark: SparkSession, landing_paths: list[str], target: str) -> DataFrame:
    """Paths of the export files that have rows in the landing table.

    The paths are kept in a manifest, ``<target>/landed_files``. Each data file of the
    landing table is scanned once, the first time it is seen, so a daily run reads the
    manifest and what is new, never the whole landing history.
    """
    manifest = f"{target}/landed_files"
    recorded = _logged(spark, manifest, "part")
    new = [f for f in data_files(spark, landing_paths, target) if f not in recorded]
    if new:
        keys = _landed_files(read_landing(spark, new)).withColumn("part", F.lit(None).cast("string"))
        parts = spark.createDataFrame([(None, f) for f in new], LANDED_FILES)
        write_table(keys.unionByName(parts), manifest, mode="append")
    if not table_exists(spark, manifest):
        return spark.createDataFrame([], "path string")
    return spark.read.schema(LANDED_FILES).parquet(manifest).where(F.col("path").isNotNull()).select("path").distinct()


def land_export_files(
    spark: SparkSession, files: DataFrame, landing_paths: list[str], target: str, batch_id: str | None = None
) -> DataFrame:
    """Append newly dropped export files to the landing table; return the batch's rows.

    ``landing_paths`` are the tables that make up the landing table so far, besides
    ``<target>/landing``. Failing files are written to ``<target>/quarantine`` once, and
    are not opened again unless their file time changes; a second run over the same files
    appends nothing. Each new file is opened once.
    """
    batch_id = batch_id or uuid.uuid4().hex
    fresh = files.join(landed_files(spark, landing_paths, target), "path", "left_anti")
    quarantine = f"{target}/quarantine"
    if table_exists(spark, quarantine):
        known = spark.read.parquet(quarantine).select("path", "modification_time")
        fresh = fresh.join(known, ["path", "modification_time"], "left_anti")
    members = materialize(spark, exports.export_members(fresh), "landing")
    times = members.select("path", "modification_time").distinct()
    failed = exports.file_report(members).where(F.col("status") != "ok").join(times, "path")
    write_table(failed, f"{quarantine}/batch={batch_id}", mode="append")
    batch_path = f"{target}/landing/batch={batch_id}"
    write_table(landing_rows(members), batch_path, mode="append")
    return read_table(spark, batch_path, schemas.LANDING)


def read_landing(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The landing rows in the given folders or data files (missing ones are skipped)."""
    present = [p for p in paths if table_exists(spark, p)]
    files = [f for p in present for f in spark.read.schema(schemas.LANDING).parquet(p).inputFiles()] if len(present) > 1 else present
    return spark.read.schema(schemas.LANDING).parquet(*files) if files else spark.createDataFrame([], schemas.LANDING)


# --- merging deliveries into the stored series ---------------------------------------


def merge_rows(spark: SparkSession, rows: DataFrame, series_path: str, buckets: int | None = None) -> list[int]:
    """Merge landed rows into the stored series; return the buckets replaced.

    Only the buckets of the rows' stations are read (partition pruning) and written, so
    a merge costs what it touches, not the size of the series. Per (station, date) the
    highest ranked of the stored row and the incoming clean rows is kept. ``buckets`` sets
    the bucket count of a new series; a stored series keeps its own.
    """
    incoming = clean_with_lineage(rows).select("station", "date", "max_temp_c", "min_temp_c", *DELIVERY_RANK)
    count = bucket_count(spark, series_path, buckets)
    bucket = station_bucket("station", count)
    merged = incoming
    if table_exists(spark, series_path):
        touched = [r[0] for r in incoming.select(bucket).distinct().collect()]  # at most ``count``
        if not touched:
            return []
        stored = read_bucketed(spark, series_path, STORED_SERIES, touched)
        merged = incoming.unionByName(stored.select(*incoming.columns))
    values = ["max_temp_c", "min_temp_c", "source_file", "line_no"]
    merged = latest_of(merged, ["station", "date"], values).select(*STORED_SERIES.fieldNames())
    replace_buckets(merged.withColumn(BUCKET, bucket), series_path, count)
    root = f"{series_path}/buckets={count}"
    written = f"{root}/version={next(newest_versions(spark, root))}"
    return sorted(int(name.split("=")[1]) for name in subfolders(spark, written, f"{BUCKET}="))


def merge_deliveries(
    spark: SparkSession, deliveries: DataFrame, series_path: str, log_path: str, buckets: int | None = None
) -> None:
    """Merge deliveries (whole source files), however many, into the stored series.

    Deliveries already in the merge log are skipped; the log records them only after
    their buckets are replaced. A merge re-applied after a stop changes nothing, because a
    stored row is replaced only by a higher ranked one.
    """
    if table_exists(spark, log_path):
        merged = spark.read.schema(MERGE_LOG).parquet(log_path).select("source_file")
        deliveries = deliveries.join(merged, "source_file", "left_anti")
    merge_rows(spark, deliveries, series_path, buckets)
    log = deliveries.select("source_file").distinct().withColumn("batch", F.lit(uuid.uuid4().hex))
    write_table(log, log_path, mode="append")


def series_table(spark: SparkSession, series_path: str) -> DataFrame:
    """The stored series in the public series form."""
    return read_bucketed(spark, series_path, STORED_SERIES).select(*schemas.DAILY_SERIES.fieldNames())


# --- the daily refresh ----------------------------------------------------------------


def merge_new_files(spark: SparkSession, landing_paths: list[str], target: str, buckets: int | None = None) -> None:
    """Merge the landing table's data files that are not merged yet into ``<target>/series``.

    Files are logged in ``<target>/merged_files`` after the merge; merges are idempotent, so
    files merged again after a stop between the merge and the log change nothing.
    """
    log_path = f"{target}/merged_files"
    done = _logged(spark, log_path, "file")
    pending = [f for f in data_files(spark, landing_paths, target) if f not in done]
    if not pending:
        return
    merge_rows(spark, read_landing(spark, pending), f"{target}/series", buckets)
    write_table(spark.createDataFrame([(f,) for f in pending], "file string"), log_path, mode="append")


def full_refresh(
    spark: SparkSession, files: DataFrame, landing_paths: list[str], target: str, buckets: int | None = None
) -> DataFrame:
    """Land new export files, merge them into the series, publish both wave tables.

    Steps, each a committed Spark write under ``target``:

    1. validate the export files and quarantine the failing ones; land the new valid
       ones as a new landing batch (files landed before are skipped);
    2. merge every data file of the landing table not merged yet into the bucketed daily
       series (``series``), so a daily run reads the day's deliveries and the buckets they
       touch, not the whole landing history;
    3. detect heat and cold waves from the series and replace the two result tables
       (``heat_waves``, ``cold_waves``).

    Rerunning with no new files lands and merges nothing and writes the same tables; a
    stopped run restarts from the top, merging whatever was landed but not merged.
    """
    land_export_files(spark, files, landing_paths, target)
    merge_new_files(spark, landing_paths, target, buckets)
    return publish_series(spark, series_table(spark, f"{target}/series"), f"{target}/heat_waves", f"{target}/cold_waves")


def main(argv: list[str] | None = None) -> None:
    """Command line for the daily refresh:

    ``python -m climate_spells.plans.refresh --exports <folder or listing table>
    --landing <landed-rows table> [--landing <more>] --target <folder>``
    """
    import argparse

    from pyspark.sql import SparkSession

    parser = argparse.ArgumentParser(description="Land new export files, rebuild the series, publish waves.")
    parser.add_argument("--exports", required=True, help="folder of dropped export files, or a listing table")
    parser.add_argument("--landing", action="append", default=[], help="existing landed-rows table(s)")
    parser.add_argument("--target", required=True, help="folder for landing batches, series and wave tables")
    parser.add_argument("--buckets", type=int, help="buckets of a new series (one write task each)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("climate_spells-refresh").getOrCreate()
    files = exports.read_export_files(spark, args.exports)
    published = full_refresh(spark, files, args.landing, args.target, args.buckets)
    counts = {r["kind"]: r["n"] for r in published.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    print(f"published {counts.get('heat', 0)} heat waves and {counts.get('cold', 0)} cold waves to {args.target}")


if __name__ == "__main__":
    main()
