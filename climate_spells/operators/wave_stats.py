"""Summaries and comparisons over detected waves.

Waves are few next to the series (a station has a handful a year), so these are cheap
aggregations. Where a wave must meet calendar days (coverage counts, day marking,
overlap matching), the wave is expanded into its days and matched by an equi-join on
(station, date); no join ever pairs up all waves or days of a station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def wave_days(waves: DataFrame, *carry: str) -> DataFrame:
    """One row per calendar day of each wave, from ``from_date`` to ``to_date``."""
    return waves.select(
        *carry,
        "station",
        F.explode(F.sequence("from_date", "to_date")).alias("date"),
    )


def waves_per_station_year(published: DataFrame) -> DataFrame:
    """Per (kind, station, year of from_date): wave count, wave days, longest wave."""
    return published.groupBy("kind", "station", F.year("from_date").alias("year")).agg(
        F.count(F.lit(1)).alias("waves"),
        F.sum("duration_days").cast("bigint").alias("wave_days"),
        F.max("duration_days").alias("longest_days"),
    )


def annual_wave_summary(published: DataFrame) -> DataFrame:
    """Per (kind, year of from_date): stations with waves, wave count, mean duration and
    peak temperature (highest max for heat, lowest min for cold)."""
    return published.groupBy("kind", F.year("from_date").alias("year")).agg(
        F.count_distinct("station").alias("stations"),
        F.count(F.lit(1)).alias("waves"),
        F.avg("duration_days").alias("mean_duration_days"),
        F.when(F.col("kind") == "heat", F.max("max_temp_c")).otherwise(F.min("min_temp_c")).alias("peak_temp_c"),
    )


def longest_heat_waves(heat: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` longest heat waves, ranked 1..n by duration, peak, station, start.

    The limit is planned as a per-partition top-n merged on one task, so only ``n`` rows
    per partition move; the rank is numbered over those ``n`` rows.
    """
    order = [F.col("duration_days").desc(), F.col("max_temp_c").desc(), F.col("station").asc(), F.col("from_date").asc()]
    top = heat.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "station", "from_date", "to_date", "duration_days", "tropical_days", "max_temp_c",
    )


def station_wave_extremes(published: DataFrame) -> DataFrame:
    """Per (kind, station): the longest wave (earliest on ties), the extreme temperature
    and the wave count."""
    longest = F.min(F.struct((-F.col("duration_days")).alias("neg_days"), F.col("from_date")))
    return (
        published.groupBy("kind", "station")
        .agg(
            longest.alias("l"),
            F.when(F.col("kind") == "heat", F.max("max_temp_c")).otherwise(F.min("min_temp_c")).alias("extreme_temp_c"),
            F.count(F.lit(1)).alias("waves"),
        )
        .select(
            "kind",
            "station",
            F.col("l.from_date").alias("longest_from"),
            (-F.col("l.neg_days")).cast("bigint").alias("longest_days"),
            "extreme_temp_c",
            "waves",
        )
    )


def concurrent_wave_days(published: DataFrame) -> DataFrame:
    """Per (kind, date): stations inside a wave of that kind on that calendar date.

    Waves of one kind never overlap at a station (run ids grow with the date), so each
    (kind, station, date) occurs once and a plain count is the distinct station count.
    """
    days = wave_days(published, "kind")
    return days.groupBy("kind", "date").agg(F.count(F.lit(1)).alias("stations"))


def province_heat_wave_days(heat: DataFrame, stations: DataFrame) -> DataFrame:
    """Per (province, year of from_date): stations, waves and heat-wave days.

    Waves of stations without a registry row, or with a NULL province, fall under a NULL
    province; province text is taken as stored.
    """
    registry = stations.select(F.col("stn").alias("station"), "province")
    joined = heat.join(registry, "station", "left")
    return joined.groupBy("province", F.year("from_date").alias("year")).agg(
        F.count_distinct("station").alias("stations"),
        F.count(F.lit(1)).alias("waves"),
        F.sum("duration_days").cast("bigint").alias("wave_days"),
    )


def wave_gaps(published: DataFrame) -> DataFrame:
    """Per wave with a predecessor of the same kind and station: the calendar days
    between the previous wave's end and this wave's start."""
    w = Window.partitionBy("kind", "station").orderBy("from_date")
    prev = published.select("kind", "station", "from_date", F.lag("to_date").over(w).alias("prev_to_date"))
    return prev.where(F.col("prev_to_date").isNotNull()).select(
        "kind",
        "station",
        "from_date",
        "prev_to_date",
        (F.datediff("from_date", "prev_to_date") - 1).cast("int").alias("gap_days"),
    )


def wave_definition_diff(row_waves: DataFrame, calendar_waves: DataFrame) -> DataFrame:
    """Match row-adjacent and calendar-adjacent waves of a station by overlapping spans.

    Status ``row_only`` / ``calendar_only`` for a wave with no overlapping counterpart,
    ``different`` for an overlapping pair whose spans differ; identical spans are left
    out. Overlaps are found by a (station, date) equi-join of the waves' days.
    """
    rows = row_waves.select("station", F.col("from_date").alias("row_from"), F.col("to_date").alias("row_to"))
    cals = calendar_waves.select("station", F.col("from_date").alias("cal_from"), F.col("to_date").alias("cal_to"))
    row_days = rows.select("station", "row_from", "row_to", F.explode(F.sequence("row_from", "row_to")).alias("date"))
    cal_days = cals.select("station", "cal_from", "cal_to", F.explode(F.sequence("cal_from", "cal_to")).alias("date"))
    pairs = row_days.join(cal_days, ["station", "date"]).select("station", "row_from", "row_to", "cal_from", "cal_to").distinct()
    different = pairs.where((F.col("row_from") != F.col("cal_from")) | (F.col("row_to") != F.col("cal_to"))).select(
        "station", F.lit("different").alias("status"), "row_from", "row_to", "cal_from", "cal_to"
    )
    row_only = rows.join(pairs.select("station", "row_from"), ["station", "row_from"], "left_anti").select(
        "station", F.lit("row_only").alias("status"), "row_from", "row_to",
        F.lit(None).cast("date").alias("cal_from"), F.lit(None).cast("date").alias("cal_to"),
    )
    cal_only = cals.join(pairs.select("station", "cal_from"), ["station", "cal_from"], "left_anti").select(
        "station", F.lit("calendar_only").alias("status"),
        F.lit(None).cast("date").alias("row_from"), F.lit(None).cast("date").alias("row_to"), "cal_from", "cal_to",
    )
    return different.unionByName(row_only).unionByName(cal_only)


def wave_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Heat waves added, removed or changed between two detections, by (station, from_date)."""
    o = old.select(
        "station", "from_date",
        F.col("to_date").alias("old_to_date"), F.col("duration_days").alias("old_duration_days"),
        F.col("tropical_days").alias("old_tropical_days"), F.col("max_temp_c").alias("old_max_temp_c"),
        F.lit(True).alias("in_old"),
    )
    n = new.select(
        "station", "from_date",
        F.col("to_date").alias("new_to_date"), F.col("duration_days").alias("new_duration_days"),
        F.col("tropical_days").alias("new_tropical_days"), F.col("max_temp_c").alias("new_max_temp_c"),
        F.lit(True).alias("in_new"),
    )
    both = o.join(n, ["station", "from_date"], "full")
    differs = (
        ~F.col("old_to_date").eqNullSafe(F.col("new_to_date"))
        | ~F.col("old_duration_days").eqNullSafe(F.col("new_duration_days"))
        | ~F.col("old_tropical_days").eqNullSafe(F.col("new_tropical_days"))
        | ~F.col("old_max_temp_c").eqNullSafe(F.col("new_max_temp_c"))
    )
    change = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(differs, "changed")
    )
    return both.select(
        "station", "from_date", change.alias("change"),
        "old_to_date", "new_to_date", "old_duration_days", "new_duration_days", "old_max_temp_c", "new_max_temp_c",
    ).where(F.col("change").isNotNull())


def enrich_with_registry(heat: DataFrame, stations: DataFrame) -> DataFrame:
    """Heat waves with the station's registry name (trimmed), province and position;
    all four NULL when the station has no registry row."""
    registry = stations.select(
        F.col("stn").alias("station"),
        F.regexp_replace("name", r"(?U)^\s+|\s+$", "").alias("name"),
        "province",
        "lat",
        "lon",
    )
    return heat.join(registry, "station", "left")
