"""Data-quality checks on landed rows and the daily series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climate_spells.functions.temperature import parse_yyyymmdd, tenths_to_celsius, utc_date
from climate_spells.operators.observations import latest_of

# The stray sentinel of a missing temperature, in °C.
SENTINEL_C = -999.9

# A value outside the integer range, standing for NULL when NULL must compare as a value.
_NULL_KEY = -(1 << 40)


def _null_as_value(c: Column) -> Column:
    return F.coalesce(c.cast("bigint"), F.lit(_NULL_KEY))


def repeated_observations(clean_rows: DataFrame) -> DataFrame:
    """Station days delivered more than once, and whether the deliveries disagree.

    ``conflicting`` is true when the rows hold more than one distinct (TX, TN) pair,
    NULL equal only to NULL: that is when TX or TN is not the same on every row, which
    min/max aggregates decide without a distinct aggregation.
    """
    tx, tn = _null_as_value(F.col("TX")), _null_as_value(F.col("TN"))
    grouped = clean_rows.groupBy("station", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("source_file").alias("n_sources"),
        ((F.min(tx) != F.max(tx)) | (F.min(tn) != F.max(tn))).alias("conflicting"),
    )
    return grouped.where(F.col("n_rows") > 1)


def invalid_date_rows(raw: DataFrame) -> DataFrame:
    """Landed rows whose date is missing (``missing``) or not a real date (``invalid``).

    One row per (source_file, line_no); exact repeats collapse.
    """
    bad = raw.where(parse_yyyymmdd(raw["YYYYMMDD"]).isNull()).select(
        "STN",
        "YYYYMMDD",
        "source_file",
        "line_no",
        "loaded_at",
        F.when(F.col("YYYYMMDD").isNull(), "missing").otherwise("invalid").alias("reason"),
    )
    return bad.dropDuplicates(["source_file", "line_no"])


def inconsistent_extremes(series: DataFrame) -> DataFrame:
    """Series days with the -999.9 sentinel (``sentinel``, first) or with the maximum
    below the minimum (``max_below_min``)."""
    sentinel = (F.col("max_temp_c") == SENTINEL_C) | (F.col("min_temp_c") == SENTINEL_C)
    swapped = F.col("max_temp_c") < F.col("min_temp_c")
    issue = F.when(F.coalesce(sentinel, F.lit(False)), "sentinel").when(F.coalesce(swapped, F.lit(False)), "max_below_min")
    return series.select("station", "date", "max_temp_c", "min_temp_c", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def correction_report(clean_rows: DataFrame) -> DataFrame:
    """Station days whose first and latest deliveries differ in TX or TN (NULL-safe).

    Deliveries rank by (loaded_at, source_file, line_no); ``revisions`` is the number of
    distinct source files minus one.
    """
    rank = [F.col("loaded_at"), F.col("source_file"), F.col("line_no")]
    grouped = clean_rows.groupBy("station", "date").agg(
        F.min(F.struct(*rank, "TX", "TN")).alias("first"),
        F.max(F.struct(*rank, "TX", "TN")).alias("last"),
        F.count_distinct("source_file").alias("n_sources"),
    )
    revised = ~F.col("first.TX").eqNullSafe(F.col("last.TX")) | ~F.col("first.TN").eqNullSafe(F.col("last.TN"))
    return grouped.where(revised).select(
        "station",
        "date",
        tenths_to_celsius(F.col("first.TX")).alias("first_max_temp_c"),
        tenths_to_celsius(F.col("last.TX")).alias("latest_max_temp_c"),
        tenths_to_celsius(F.col("first.TN")).alias("first_min_temp_c"),
        tenths_to_celsius(F.col("last.TN")).alias("latest_min_temp_c"),
        (F.col("n_sources") - 1).cast("bigint").alias("revisions"),
    )


def data_freshness(clean_rows: DataFrame) -> DataFrame:
    """Per station: newest observed date, newest load time, and the days between them
    (to the UTC date of the load)."""
    grouped = clean_rows.groupBy("station").agg(
        F.max("date").alias("last_date"), F.max("loaded_at").alias("last_loaded_at")
    )
    return grouped.select(
        "station",
        "last_date",
        "last_loaded_at",
        F.datediff(utc_date(F.col("last_loaded_at")), F.col("last_date")).cast("int").alias("lag_days"),
    )


def unregistered_stations(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations reporting without a registry row (``unregistered``, with their row count)
    and registry rows that never report (``silent``, 0 rows)."""
    reported = raw.groupBy(F.col("STN").alias("station")).agg(F.count(F.lit(1)).alias("rows"))
    registry = stations.select(F.col("stn").alias("station")).distinct()
    unregistered = reported.join(registry, "station", "left_anti").select(
        F.lit("unregistered").alias("side"), "station", "rows"
    )
    silent = registry.join(reported.select("station"), "station", "left_anti").select(
        F.lit("silent").alias("side"), "station", F.lit(0).cast("bigint").alias("rows")
    )
    return unregistered.unionByName(silent)


# Days between a delivery's last observed day and its landing that make it late.
LATE_AFTER_DAYS = 14


def late_deliveries(clean_rows: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Deliveries (source files) that landed at least ``late_after_days`` days after the
    last day they observe, and how much of the series they still supply.

    Per source file: ``stations``, ``first_date`` and ``last_date`` observed, the latest
    ``loaded_at``, ``lag_days`` (UTC load date minus last date), ``rows``, and
    ``current_rows``: the (station, date) days on which the file is the newest delivery.
    The winners come from the same group-limited ranking as the series, so repeats of a
    day are thinned before any shuffle; per-file totals are partial aggregates.
    """
    winners = latest_of(clean_rows, ["station", "date"], ["source_file", "line_no"])
    current = winners.groupBy("source_file").agg(F.count(F.lit(1)).alias("current_rows"))
    per_file = clean_rows.groupBy("source_file").agg(
        F.count_distinct("station").alias("stations"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
    )
    lag = F.datediff(utc_date(F.col("loaded_at")), F.col("last_date")).cast("int")
    late = per_file.select("*", lag.alias("lag_days")).where(F.col("lag_days") >= late_after_days)
    return late.join(current, "source_file", "left").select(
        "source_file",
        "stations",
        "first_date",
        "last_date",
        "loaded_at",
        "lag_days",
        "rows",
        F.coalesce("current_rows", F.lit(0)).cast("bigint").alias("current_rows"),
    )
