"""Months in which a station's temperatures shift against its neighbours', as after a move or
a new sensor. Such a shift changes how many waves are found, though the climate has not changed.

Weather and climate reach neighbouring stations alike, so they cancel out in the difference.
What is left is cut into segments of steady mean, each cut at a price that noise does not pay.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climate_spells.operators.regional_events import EARTH_RADIUS_KM, station_distances
from climate_spells.plans.workspace import materialize

NEIGHBOURS = 5
MIN_MONTHS = 12
#: Price of a cut, in variances of the noise times the logarithm of the series' length.
PENALTY = 5.0
FIRST_RADIUS_KM = 100.0


def nearest_stations(spark: SparkSession, stations: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """(station, near) for the ``count`` nearest others of each station; ties go to the lower number.

    Whoever has enough stations within a radius is done; the others search four times as far,
    up to the other side of the Earth. So only remote stations meet many others.
    """
    stations, found, radius = materialize(spark, stations, "nearest-stations"), None, FIRST_RADIUS_KM
    left = stations.select(F.col("stn").alias("station"))
    order = Window.partitionBy("station").orderBy("km", "near")
    while True:
        last = radius >= math.pi * EARTH_RADIUS_KM
        near = station_distances(stations, radius).join(left, "station").withColumn("rank", F.row_number().over(order))
        near = materialize(spark, near.where(F.col("rank") <= count), "nearest-stations")
        done = near.where(F.col("rank") == count).select("station")
        kept = (near if last else near.join(done, "station", "left_semi")).select("station", "near")
        found = kept if found is None else found.union(kept)
        left = materialize(spark, left.join(done, "station", "left_anti"), "nearest-stations")
        if last or left.isEmpty():
            return found
        radius = min(radius * 4, math.pi * EARTH_RADIUS_KM + 1)


def monthly_differences(series: DataFrame, neighbours: DataFrame) -> DataFrame:
    """(station, month, x): the median over each month of a station's difference to its neighbours.

    Values are taken from the station's own median of the calendar month, so neither season
    nor height matters. Days on which no neighbour has a value are left out.
    """
    known = series.where("max_temp_c is not null").select("station", "date", F.month("date").alias("m"), "max_temp_c")
    usual = known.groupBy("station", "m").agg(F.median("max_temp_c").alias("usual"))
    anomaly = known.join(usual, ["station", "m"]).select("station", "date", (F.col("max_temp_c") - F.col("usual")).alias("own"))
    around = anomaly.select(F.col("station").alias("near"), "date", F.col("own").alias("there")).join(neighbours, "near")
    around = around.groupBy("station", "date").agg(F.avg("there").alias("around"))
    days = anomaly.join(around, ["station", "date"]).select("station", F.trunc("date", "month").alias("month"), (F.col("own") - F.col("around")).alias("x"))
    return days.groupBy("station", "month").agg(F.median("x").alias("x"))


def cut_series(x: np.ndarray, least: int = MIN_MONTHS, penalty: float = PENALTY) -> list[int]:
    """Where to cut ``x`` into segments of at least ``least`` values, so that their squared
    deviations and the price of the cuts are least together; of equal ways, the one with fewer cuts."""
    n = len(x)
    if n < 2 * least:
        return []
    x = x - x.mean()
    price = penalty * math.log(n) * (np.diff(x) ** 2).mean() / 2
    total, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x**2)])
    cost, cuts, back = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0], cuts[0] = -price, -1
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        each = cost[start] + price + squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        equal = np.flatnonzero(each <= each.min() + 1e-9 * (1 + squares[-1]))
        back[end] = equal[cuts[equal].argmin()]
        cost[end], cuts[end] = each[back[end]], cuts[back[end]] + 1
    found, at = [], back[n]
    while at:
        found.append(int(at))
        at = back[at]
    return found[::-1]


def _station_breaks(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("month")
    x, cuts = rows["x"].to_numpy(), cut_series(rows["x"].to_numpy())
    means = [part.mean() for part in np.split(x, cuts)]
    return pd.DataFrame({"station": rows["station"].iloc[: len(cuts)].to_numpy(), "month": rows["month"].to_numpy()[cuts], "shift_c": np.diff(means)})


def station_break_points(spark: SparkSession, series: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per shift: the first month after it, and by how much the difference changed.

    Only stations in the registry that have observed a maximum take part. A station has one
    value a month, so its group is bounded by the calendar.
    """
    observed = series.where("max_temp_c is not null").select(F.col("station").alias("stn")).distinct()
    placed = stations.where("lat is not null and lon is not null").select("stn", "lat", "lon").join(observed, "stn")
    placed = materialize(spark, placed, "break-points")
    registered = series.join(placed.select(F.col("stn").alias("station")), "station", "left_semi")
    months = monthly_differences(registered, nearest_stations(spark, placed))
    return months.groupBy("station").applyInPandas(_station_breaks, "station bigint, month date, shift_c double")
