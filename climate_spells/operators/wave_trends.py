"""Whether a station's wave days become more or fewer over the years, and how fast.

The test asks only which of two years had more wave days, so a single extreme year cannot
make a trend. A station has one value a year, so its years fit into an array, and all pairs
of years are compared within it.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from climate_spells.operators.wave_stats import waves_per_station_year

#: Series rows that a year needs to count.
MIN_DAYS_A_YEAR = 330


def counted_years(series: DataFrame, min_days: int = MIN_DAYS_A_YEAR) -> DataFrame:
    """(station, year) of the years with at least ``min_days`` rows in the daily series."""
    days = series.groupBy("station", F.year("date").alias("year")).agg(F.count("*").alias("days"))
    return days.where(F.col("days") >= min_days).select("station", "year")


@pandas_udf(DoubleType())
def _both_tails(z: pd.Series) -> pd.Series:
    """The chance that a standard normal value lies at least ``z`` from zero."""
    return (z / math.sqrt(2)).map(math.erfc)


def _total(items: Column | str, value) -> Column:
    return F.aggregate(F.transform(items, lambda x: value(x).cast("long")), F.lit(0).cast("long"), lambda a, b: a + b)


def trend_of_values(values: DataFrame, keys: list[str]) -> DataFrame:
    """Mann-Kendall test and median slope of (year, value) rows, one a year for each key.

    ``score`` is the number of pairs of years whose later value is greater, less those whose
    later value is smaller. ``p_value`` corrects its variance for equal values. ``slope`` is
    the median change a year over all pairs, NULL for a single year.
    """
    grouped = values.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("year", "value"))).alias("v"))
    later = lambda x: F.filter("v", lambda y: y["year"] > x["year"])
    equal = lambda x: F.size(F.filter("v", lambda y: y["value"] == x["value"]))
    slopes = F.transform("v", lambda x: F.transform(later(x), lambda y: (y["value"] - x["value"]) / (y["year"] - x["year"])))
    n = F.col("years")
    found = grouped.select(
        *keys,
        F.size("v").cast("long").alias("years"),
        _total("v", lambda x: _total(later(x), lambda y: F.signum(y["value"] - x["value"]))).alias("score"),
        _total("v", lambda x: (equal(x) - 1) * (2 * equal(x) + 5)).alias("ties"),
        F.array_sort(F.flatten(slopes)).alias("slopes"),
    )
    deviation = F.sqrt((n * (n - 1) * (2 * n + 5) - F.col("ties")) / 18)
    z = F.when(F.col("score") == 0, 0.0).otherwise((F.abs("score") - 1) / deviation)
    middle = lambda shift: F.get("slopes", F.floor((F.size("slopes") + shift) / 2).cast("int"))
    return found.select(*keys, "years", "score", _both_tails(z).alias("p_value"), ((middle(-1) + middle(0)) / 2).alias("slope"))


def wave_day_trends(series: DataFrame, published: DataFrame) -> DataFrame:
    """One row per kind and station with a counted year: the trend of its wave days.

    Years without a wave count as zero; years with too few rows are left out, not filled in.
    """
    kinds = counted_years(series).withColumn("kind", F.explode(F.array(F.lit("heat"), F.lit("cold"))))
    found = waves_per_station_year(published).select("kind", "station", "year", "wave_days")
    values = kinds.join(found, ["kind", "station", "year"], "left").withColumn("value", F.coalesce("wave_days", F.lit(0)))
    return trend_of_values(values, ["kind", "station"])
