"""Summaries of the clean daily series (one row per station and date).

All are grouped aggregations with map-side partial aggregation; groups are at most a
station's days, and the shuffle carries one partial row per group and input split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.05, 0.5, 0.95)

# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def monthly_station_summary(series: DataFrame) -> DataFrame:
    """Per (station, year, month): days, means, extremes, tropical and frost days."""
    return series.groupBy(
        "station", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("max_temp_c").alias("mean_max_c"),
        F.avg("min_temp_c").alias("mean_min_c"),
        F.max("max_temp_c").alias("highest_max_c"),
        F.min("min_temp_c").alias("lowest_min_c"),
        F.count_if(F.col("max_temp_c") >= 30).alias("tropical_days"),
        F.count_if(F.col("min_temp_c") < 0).alias("frost_days"),
    )


def daily_climatology(series: DataFrame) -> DataFrame:
    """Per (station, month, day): number of years and long-run mean max and min.

    29 February is its own calendar day.
    """
    return series.groupBy(
        "station", F.month("date").alias("month"), F.dayofmonth("date").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("years"),
        F.avg("max_temp_c").alias("mean_max_c"),
        F.avg("min_temp_c").alias("mean_min_c"),
    )


def yearly_hottest_day(series: DataFrame) -> DataFrame:
    """Per (station, year) with a maximum: the hottest and coldest day (earliest on ties)."""
    hottest = F.min(F.when(F.col("max_temp_c").isNotNull(), F.struct((-F.col("max_temp_c")).alias("k"), "date")))
    coldest = F.min(F.when(F.col("min_temp_c").isNotNull(), F.struct(F.col("min_temp_c").alias("k"), "date")))
    return (
        series.groupBy("station", F.year("date").alias("year"))
        .agg(hottest.alias("h"), coldest.alias("c"))
        .where(F.col("h").isNotNull())
        .select(
            "station",
            "year",
            F.col("h.date").alias("hottest_date"),
            (-F.col("h.k")).alias("hottest_c"),
            F.col("c.date").alias("coldest_date"),
            F.col("c.k").alias("coldest_c"),
        )
    )


def temperature_threshold_days(series: DataFrame) -> DataFrame:
    """Per (station, year): days over each wave threshold (NULLs count in ``days`` only)."""
    return series.groupBy("station", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("max_temp_c") >= 25).alias("summer_days"),
        F.count_if(F.col("max_temp_c") >= 30).alias("tropical_days"),
        F.count_if(F.col("max_temp_c") < 0).alias("ice_days"),
        F.count_if(F.col("min_temp_c") < -10).alias("high_frost_days"),
    )


def station_coverage(series: DataFrame) -> DataFrame:
    """Per station: span, days present and missing, NULL maximum and minimum days."""
    return (
        series.groupBy("station")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("days_present"),
            F.count_if(F.col("max_temp_c").isNull()).alias("null_max_days"),
            F.count_if(F.col("min_temp_c").isNull()).alias("null_min_days"),
        )
        .select(
            "station",
            "first_date",
            "last_date",
            "days_present",
            (F.datediff("last_date", "first_date") + 1 - F.col("days_present")).cast("bigint").alias("days_missing"),
            "null_max_days",
            "null_min_days",
        )
    )


def approx_temperature_quantiles(series: DataFrame, quantiles: tuple[float, ...] = QUANTILES) -> DataFrame:
    """Approximate percentiles of daily max and min per station, one row per quantile.

    A mergeable sketch (``percentile_approx``) per station: partial sketches are built
    before the shuffle, and each returned value is one present in the data, with rank
    error at most n / ``QUANTILE_ACCURACY``.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_station = series.groupBy("station").agg(
        F.percentile_approx("max_temp_c", qs, QUANTILE_ACCURACY).alias("max_qs"),
        F.percentile_approx("min_temp_c", qs, QUANTILE_ACCURACY).alias("min_qs"),
        F.count("max_temp_c").alias("n_max"),
        F.count("min_temp_c").alias("n_min"),
    ).where((F.col("n_max") > 0) | (F.col("n_min") > 0))
    # A column without values has no array of percentiles, so each array is read by place.
    return per_station.select("station", "max_qs", "min_qs", F.posexplode(qs).alias("at", "q")).select(
        "station", "q", F.get("max_qs", F.col("at")).alias("max_q"), F.get("min_qs", F.col("at")).alias("min_q")
    )


def first_observation(series: DataFrame) -> DataFrame:
    """The first series row by station, then date (a top-1, no global sort)."""
    return series.orderBy("station", "date").limit(1).select("station", "date", "max_temp_c", "min_temp_c")
