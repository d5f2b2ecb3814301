"""Warm and cold spells measured against each station's own climate.

Fixed thresholds suit one region. Here a day is warm or cold when it lies outside what the
station usually sees around that calendar day, so coastal and inland stations compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climate_spells.operators.runs import add_calendar_runs

POOL_DAYS = 2
WARM_SHARE = 0.9
COLD_SHARE = 0.1
SPELL_DAYS = 6


def _calendar_day(date: Column) -> Column:
    return (F.month(date) * 100 + F.dayofmonth(date)).alias("calendar_day")


def calendar_day_thresholds(series: DataFrame) -> DataFrame:
    """Per station and calendar day: ``warm_above`` and ``cold_below``, the 90th percentile
    of the maxima and the 10th of the minima observed at most ``POOL_DAYS`` days away in any
    year. Each is an observed value; it is NULL if the pool has none.

    A pool holds a few values a year, so no group grows with the number of stations.
    """
    near = F.explode(F.sequence(F.date_sub("date", POOL_DAYS), F.date_add("date", POOL_DAYS))).alias("near")
    pools = series.select("station", "max_temp_c", "min_temp_c", near)
    return pools.groupBy("station", _calendar_day(F.col("near"))).agg(
        F.expr(f"percentile_disc({WARM_SHARE}) WITHIN GROUP (ORDER BY max_temp_c)").alias("warm_above"),
        F.expr(f"percentile_disc({COLD_SHARE}) WITHIN GROUP (ORDER BY min_temp_c)").alias("cold_below"),
    )


def spell_duration_index(series: DataFrame) -> DataFrame:
    """Per station and year: days observed, and how many lie in warm and in cold spells.

    A spell is ``SPELL_DAYS`` or more warm (or cold) days on consecutive dates. A missing day
    or a NULL temperature ends it, the end of a year doesn't. ``series`` has one row per
    station and date and is read twice, so pass a stored one.
    """
    days = series.select("station", "date", "max_temp_c", "min_temp_c", _calendar_day(F.col("date")))
    flagged = days.join(calendar_day_thresholds(series), ["station", "calendar_day"]).select(
        "station",
        "date",
        F.coalesce(F.col("max_temp_c") > F.col("warm_above"), F.lit(False)).alias("warm"),
        F.coalesce(F.col("min_temp_c") < F.col("cold_below"), F.lit(False)).alias("cold"),
    )
    runs = add_calendar_runs(flagged, {"warm": "warm_run", "cold": "cold_run"}, ["station"])

    def in_spell(kind: str) -> Column:
        length = F.count_if(F.col(kind)).over(Window.partitionBy("station", f"{kind}_run"))
        return (F.col(kind) & (length >= SPELL_DAYS)).alias(f"in_{kind}_spell")

    marked = runs.select("station", F.year("date").alias("year"), in_spell("warm"), in_spell("cold"))
    return marked.groupBy("station", "year").agg(
        F.count("*").alias("days"),
        F.count_if("in_warm_spell").alias("warm_spell_days"),
        F.count_if("in_cold_spell").alias("cold_spell_days"),
    )
