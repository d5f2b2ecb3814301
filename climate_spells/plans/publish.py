"""Publishing wave tables and serving them.

``publish_waves`` detects both kinds from one stored series and writes the heat table
and the cold table, each replaced whole. The series is a stored table, checked against
its schema before the first result write, and no result path may be the series path,
so a run never replaces a table it reads.

``list_waves`` serves a published table as an ordered listing of at most 1,000 rows;
a missing table raises ``MissingTableError``, an empty one returns no rows with the
declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climate_spells import schemas
from climate_spells.operators.waves import find_cold_waves, find_heat_waves
from climate_spells.sources.tables import read_table, to_json_records, write_table

# Most rows a listing returns.
LISTING_LIMIT = 1000



def combine_published(heat: DataFrame, cold: DataFrame) -> DataFrame:
    """The combined table (``kind`` + common columns) from the two result tables."""
    h = heat.select(
        F.lit("heat").alias("kind"), "station", "block", "from_date", "to_date", "duration_days",
        F.col("tropical_days").alias("severe_days"), "max_temp_c", F.lit(None).cast("double").alias("min_temp_c"),
    )
    c = cold.select(
        F.lit("cold").alias("kind"), "station", "block", "from_date", "to_date", "duration_days",
        F.col("high_frost_days").alias("severe_days"), "max_temp_c", "min_temp_c",
    )
    return h.unionByName(c)


def validate_series(series: DataFrame) -> None:
    """Refuse a series whose columns or types differ from the clean series schema."""
    expected = {f.name: f.dataType for f in schemas.CLEAN_SERIES.fields}
    actual = {f.name: f.dataType for f in series.schema.fields}
    for name, dtype in expected.items():
        if name not in actual:
            raise ValueError(f"series lacks column {name!r}")
        if actual[name] != dtype:
            raise ValueError(f"series column {name!r} is {actual[name].simpleString()}, expected {dtype.simpleString()}")


def publish_waves(
    spark: SparkSession, series_path: str, heat_path: str, cold_path: str, fmt: str = "parquet"
) -> DataFrame:
    """Detect both wave kinds from the stored series and write both result tables.

    Returns the combined table read back from what was written.
    """
    if len({series_path.rstrip("/"), heat_path.rstrip("/"), cold_path.rstrip("/")}) < 3:
        raise ValueError("the series and the two result tables need paths of their own")
    return publish_series(spark, read_table(spark, series_path, schemas.DAILY_SERIES), heat_path, cold_path, fmt)


def publish_series(spark: SparkSession, series: DataFrame, heat_path: str, cold_path: str, fmt: str = "parquet") -> DataFrame:
    """Detect both wave kinds from a stored series and replace both result tables."""
    validate_series(series)
    write_table(find_heat_waves(series), heat_path, fmt)
    write_table(find_cold_waves(series), cold_path, fmt)
    return combine_published(
        read_table(spark, heat_path, schemas.HEAT_WAVES, fmt), read_table(spark, cold_path, schemas.COLD_WAVES, fmt)
    )


def publish_labelled_csv(spark: SparkSession, series: DataFrame, heat_path: str, cold_path: str) -> DataFrame:
    """Publish both wave kinds as headered CSV under the published labels; the combined
    table read back from the files, with the labels of each row's own table as ``header``."""
    found = []
    for waves, labels, path in (
        (find_heat_waves(series), schemas.HEAT_WAVE_LABELS, heat_path),
        (find_cold_waves(series), schemas.COLD_WAVE_LABELS, cold_path),
    ):
        write_table(waves.withColumnsRenamed(labels), path, fmt="csv")
        labelled = T.StructType([T.StructField(labels[f.name], f.dataType) for f in waves.schema.fields])
        found.append(read_table(spark, path, labelled, fmt="csv").withColumnsRenamed({v: k for k, v in labels.items()}))
    header = F.when(F.col("kind") == "heat", F.array(*map(F.lit, schemas.HEAT_WAVE_LABELS.values())))
    return combine_published(*found).withColumn(
        "header", header.otherwise(F.array(*map(F.lit, schemas.COLD_WAVE_LABELS.values())))
    )


def list_waves(spark: SparkSession, path: str, kind: str, fmt: str = "parquet", limit: int = LISTING_LIMIT) -> DataFrame:
    """A published wave table as a listing ordered by station, then from_date."""
    schema = schemas.HEAT_WAVES if kind == "heat" else schemas.COLD_WAVES
    table = read_table(spark, path, schema, fmt)
    return table.orderBy("station", "from_date").limit(limit)


def station_waves(published: DataFrame, station: int) -> DataFrame:
    """All waves of one station (the filter reaches the series scan)."""
    return published.where(F.col("station") == F.lit(station))


def export_json_records(df: DataFrame, labels: dict[str, str], target: str | None = None) -> DataFrame:
    """Records with the given labels; written as JSON lines when ``target`` is given."""
    records = to_json_records(df, labels)
    if target is not None:
        write_table(records, target, fmt="text")
    return records
