"""How long and how extreme a wave a station must expect once in so many years.

Each year's longest wave, and its peak temperature, follow a generalised extreme value
distribution, fitted by L-moments, which few and uneven values disturb little. Fits to
samples drawn again from the same years show how uncertain a level is.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climate_spells.operators.quality import SENTINEL_C
from climate_spells.operators.wave_trends import counted_years
from climate_spells.plans.workspace import materialize

RETURN_YEARS = (10, 50)
MIN_SAMPLE_YEARS = 10
#: Samples drawn for each interval; the rank of its ends is then right to about 0.2 points.
RESAMPLES = 10_000

SCHEMA = (
    "kind string, station bigint, measure string, return_years int, sample_years bigint, level double, low double, high double"
)
_COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]


def l_moments(samples: np.ndarray) -> np.ndarray:
    """The first three unbiased L-moments of each row."""
    x, n = np.sort(samples, axis=1), samples.shape[1]
    i = np.arange(n)
    b0, b1, b2 = x.mean(1), (x * i).mean(1) / (n - 1), (x * i * (i - 1)).mean(1) / ((n - 1) * (n - 2))
    return np.stack([b0, 2 * b1 - b0, 6 * b2 - 6 * b1 + b0])


def _skew(shape: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The third L-moment over the second, by the distribution's shape, and its slope there."""
    a, b = math.log(3), math.log(2)
    x, y = np.expm1(-shape * a), np.expm1(-shape * b)
    return 2 * x / y - 3, 2 * (b * x * (y + 1) - a * y * (x + 1)) / y**2


_SHAPES = np.linspace(-1, 60, 6100)  # none is zero
_SKEWS = _skew(_SHAPES)[0]


def fit_extremes(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Location, scale and shape of the distributions with these L-moments; NaN without one.

    The third moment over the second falls steadily with the shape, which is looked up in a
    table and then made exact by Newton's method.
    """
    first, second, third = moments
    with np.errstate(divide="ignore", invalid="ignore"):
        skew = third / second
    exists = (second > 1e-12) & (np.abs(skew) < 1 - 1e-12)
    skew = np.where(exists, skew, 0)
    shape = np.interp(-skew, -_SKEWS, _SHAPES)
    for _ in range(4):
        shape[np.abs(shape) < 1e-7] = 1e-7
        value, slope = _skew(shape)
        shape = np.clip(shape - (value - skew) / slope, -1 + 1e-15, 60)
    shape[np.abs(shape) < 1e-7] = 1e-7
    gamma = np.array([math.gamma(1 + k) for k in shape.tolist()])
    scale = np.where(exists, -second * shape / (np.expm1(-shape * math.log(2)) * gamma), np.nan)
    return first - scale * (1 - gamma) / shape, scale, shape


def levels(samples: np.ndarray, share: float, return_years: int) -> np.ndarray:
    """The value exceeded once in ``return_years``, by each row's fit, if ``share`` of all
    years have one; NaN if there is none."""
    return fitted_levels(fit_extremes(l_moments(samples)), share, return_years)


def fitted_levels(fit: tuple[np.ndarray, np.ndarray, np.ndarray], share: float, return_years: int) -> np.ndarray:
    """``levels`` of samples that are fitted already."""
    location, scale, shape = fit
    below = 1 - 1 / (share * return_years)
    if below <= 0:
        return np.full(len(location), np.nan)
    return location + scale / shape * (1 - (-math.log(below)) ** shape)


def _station_levels(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    kind, station, measure = key
    sign = -1.0 if (kind, measure) == ("cold", "peak") else 1.0
    sample = sign * rows.sort_values("year")["value"].to_numpy(float)
    share, found = len(sample) / rows["years"].iloc[0], []
    drawn = np.random.default_rng(int(station)).choice(sample, (RESAMPLES, len(sample)))
    own = fit_extremes(l_moments(sample[None]))
    if math.isnan(own[1][0]):
        return pd.DataFrame(columns=_COLUMNS)
    fits = fit_extremes(l_moments(drawn))
    for years in RETURN_YEARS:
        level = sign * fitted_levels(own, share, years)[0]
        if not math.isnan(level):
            low, high = np.nanquantile(sign * fitted_levels(fits, share, years), [0.025, 0.975])
            found.append((kind, station, measure, years, len(sample), level, low, high))
    return pd.DataFrame(found, columns=_COLUMNS)


def wave_return_levels(series: DataFrame, published: DataFrame) -> DataFrame:
    """Levels with 95 % intervals per kind, station, measure and return period.

    ``duration`` takes each counted year's longest wave, ``peak`` its highest maximum (heat) or
    lowest minimum (cold, without the sentinel of a missing value). Stations with fewer than
    ten such years, or whose values follow no such distribution, have no rows. A sample holds
    one value a year, so a station's group is bounded by the calendar.
    """
    counted = counted_years(series)
    years = counted.groupBy("station").agg(F.count("*").alias("years"))
    peak = F.when(F.col("kind") == "heat", F.max("max_temp_c")).otherwise(F.min(F.when(F.col("min_temp_c") != SENTINEL_C, F.col("min_temp_c"))))
    yearly = published.groupBy("kind", "station", F.year("from_date").alias("year")).agg(
        F.max("duration_days").cast("double").alias("duration"), peak.alias("peak")
    )
    values = yearly.join(counted, ["station", "year"]).unpivot(["kind", "station", "year"], ["duration", "peak"], "measure", "value")
    sizes = values.where("value is not null").groupBy("kind", "station", "measure").agg(F.count("*").alias("n"))
    enough = sizes.where(F.col("n") >= MIN_SAMPLE_YEARS).drop("n").join(years, "station")
    sample = values.where("value is not null").join(enough, ["kind", "station", "measure"])
    # The samples are small and the work on them is not: without a fixed number of partitions,
    # adaptive execution would put all stations into one task. The join is dealt by the same
    # key, so the samples are stored first; else the planner takes the number away again.
    spark, key = series.sparkSession, ["kind", "station", "measure"]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return materialize(spark, sample, "return-levels").repartition(tasks, *key).groupBy(*key).applyInPandas(_station_levels, SCHEMA)
