"""From landed raw rows to the clean daily series.

``clean_observations`` keeps every landed row with a real date from the cut-off on, in
degrees Celsius. ``latest_daily_series`` reduces those rows to one row per station and
date, taking the most recently landed delivery.

Scale notes. A station can be re-delivered many times (one long-running station holds
about a tenth of all landed rows), so the reduction partitions by (station, date), never
by station alone: the hot station spreads over its ~46,000 calendar days, each holding
one row per delivery of that day, and a group-limited window thins repeats inside each
input split before the shuffle. After the reduction a station has at most one row per
calendar day, which bounds every per-station window downstream by the calendar, not by
the data volume.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climate_spells.functions.temperature import parse_yyyymmdd, tenths_to_celsius

# First day kept in the clean series.
DEFAULT_SINCE = _dt.date(2003, 1, 1)

SERIES_COLUMNS = ["station", "date", "max_temp_c", "min_temp_c"]

# Columns that order deliveries of one station day: the newest wins.
DELIVERY_RANK = ["loaded_at", "source_file", "line_no"]


def observation_date(raw: DataFrame) -> Column:
    """The parsed observation date of a landed row (NULL when missing or impossible)."""
    return parse_yyyymmdd(raw["YYYYMMDD"])


def clean_with_lineage(raw: DataFrame, since: _dt.date = DEFAULT_SINCE) -> DataFrame:
    """Clean rows plus the delivery columns (raw TX/TN, source_file, line_no, loaded_at).

    Rows whose date is NULL, impossible or before ``since`` are dropped; ``since`` itself
    is kept.
    """
    date = observation_date(raw)
    # Every real date from ``since`` on has an 8-digit number at least this large; the
    # integer bound is a plain column predicate, so the Parquet scan can skip row groups.
    since_number = since.year * 10000 + since.month * 100 + since.day
    return raw.where(raw["YYYYMMDD"] >= since_number).select(
        raw["STN"].cast("bigint").alias("station"),
        date.alias("date"),
        tenths_to_celsius(raw["TX"]).alias("max_temp_c"),
        tenths_to_celsius(raw["TN"]).alias("min_temp_c"),
        raw["TX"].alias("TX"),
        raw["TN"].alias("TN"),
        raw["source_file"],
        raw["line_no"],
        raw["loaded_at"],
    ).where(F.col("date") >= F.lit(since))


def clean_observations(raw: DataFrame, since: _dt.date = DEFAULT_SINCE) -> DataFrame:
    """One row per landed row with a valid date from ``since`` on; no deduplication.

    ``max_temp_c = TX / 10`` and ``min_temp_c = TN / 10``; NULL stays NULL, and sentinel or
    swapped values pass through unchanged.
    """
    return clean_with_lineage(raw, since).select(*SERIES_COLUMNS)


def latest_of(clean: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Per ``keys``, the payload of the row ranked highest by (loaded_at, source_file,
    line_no), plus its ``loaded_at``.

    Rows are hash-partitioned on ``keys`` and the first row per key is kept by
    ``row_number``. A hot station spreads over its calendar days, and each (station, date)
    holds one row per delivery of that day, so no task receives an unbounded group. The
    group is read in rank order and only its first row is kept, so Spark plans a
    group-limited window that also thins repeats before the shuffle.
    """
    rank = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in DELIVERY_RANK])
    out = payload + ([] if "loaded_at" in payload else ["loaded_at"])
    return (
        clean.select(*keys, *sorted(set(payload) | set(DELIVERY_RANK)))
        .withColumn("_rank", F.row_number().over(rank))
        .where(F.col("_rank") == 1)
        .select(*keys, *out)
    )


def latest_daily_series(raw: DataFrame, since: _dt.date = DEFAULT_SINCE) -> DataFrame:
    """One row per (station, date): the clean row of the newest delivery.

    Ties on ``loaded_at`` go to the greatest ``source_file``, then the greatest
    ``line_no``; rows still tied are exact repeats. A later NULL replaces an earlier value
    (whole-row replacement, no column-wise merge).
    """
    clean = clean_with_lineage(raw, since)
    return latest_of(clean, ["station", "date"], ["max_temp_c", "min_temp_c"])
