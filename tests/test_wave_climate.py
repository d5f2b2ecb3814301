"""Trends and return levels of waves, on values made up for the tests."""

from __future__ import annotations

import math
from statistics import NormalDist, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from climate_spells.operators import duckdb_sql, return_levels
from climate_spells.operators.wave_trends import trend_of_values
from climate_spells.plans import jobs

from frames import assert_same, duckdb_rows, spark_rows


def _trend(values: dict[int, int]) -> tuple:
    pairs = [(a, b) for a in values for b in values if a < b]
    score = sum((values[b] > values[a]) - (values[b] < values[a]) for a, b in pairs)
    count, n = {v: list(values.values()).count(v) for v in values.values()}, len(values)
    variance = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in count.values())) / 18
    p = 2 * NormalDist().cdf(-(abs(score) - 1) / math.sqrt(variance)) if score else 1.0
    return n, score, p, median((values[b] - values[a]) / (b - a) for a, b in pairs) if pairs else None


def test_trends_equal_all_pairs_of_years(spark):
    rng = np.random.default_rng(2)
    stations = {s: {int(y): int(rng.integers(4) + s * y % 9) for y in rng.choice(30, rng.integers(1, 25), replace=False)} for s in range(25)}
    stations |= {90: {2003: 5}, 91: {2003: 0, 2004: 0, 2009: 0}, 92: {y: y for y in range(20)}}
    rows = [(s, y, v) for s, values in stations.items() for y, v in values.items()]
    found = trend_of_values(spark.createDataFrame(rows, "station long, year int, value long"), ["station"]).collect()
    assert len(found) == len(stations)
    for row in found:
        assert tuple(row)[1:] == pytest.approx(_trend(stations[row.station]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trends_match_sql(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    found = jobs.wave_day_trends(spark, data_dir).drop("p_value")
    assert_same(spark_rows(found), duckdb_rows(data_dir, duckdb_sql.WAVE_DAY_TRENDS_SQL))


@pytest.mark.parametrize("shape", [-0.2, 1e-7, 0.3])
def test_fit_recovers_a_known_distribution(shape):
    uniform = (np.arange(200_000) + 0.5) / 200_000
    sample = 20 + 4 / shape * (1 - (-np.log(uniform)) ** shape)
    found = np.concatenate(return_levels.fit_extremes(return_levels.l_moments(sample[None])))
    assert found == pytest.approx([20, 4, shape], abs=0.02)
    # If half of all years have a value, once in 50 years is once in 25 values.
    assert return_levels.levels(sample[None], 0.5, 50)[0] == pytest.approx(20 + 4 / shape * (1 - (-math.log(0.96)) ** shape), rel=0.01)


def test_no_distribution_for_equal_values_or_rare_years():
    assert np.isnan(return_levels.levels(np.full((1, 12), 7.0), 1.0, 10)).all()
    assert np.isnan(return_levels.levels(np.arange(12.0)[None], 0.1, 10)).all()


def test_levels_from_waves(spark):
    rng = np.random.default_rng(5)
    series = spark.range(24 * 365).selectExpr("id % 2 station", "date_add(date'2003-01-01', cast(id div 2 as int)) date")
    series = series.union(spark.range(20 * 365).selectExpr("5L", "date_add(date'2003-01-01', cast(id as int))"))
    waves = [("cold", 5, f"{y}-01-0{k}", int(rng.integers(5, 30)), -1.0, -999.9 if k == 2 else -10.0 - float(rng.gumbel(3, 2))) for y in range(2003, 2022) for k in (1, 2)]
    waves += [("heat", 5, f"{y}-07-01", 6, 31.0 + y % 4, None) for y in range(2003, 2022)] + [("heat", 1, "2003-07-01", 9, 33.0, None)]
    table = spark.createDataFrame(waves, "kind string, station long, day string, duration_days long, max_temp_c double, min_temp_c double")
    found = return_levels.wave_return_levels(series, table.selectExpr("*", "cast(day as date) from_date")).collect()
    assert sorted((r.kind, r.measure, r.return_years) for r in found) == [
        ("cold", "duration", 10), ("cold", "duration", 50), ("cold", "peak", 10), ("cold", "peak", 50), ("heat", "peak", 10), ("heat", "peak", 50),
    ]
    assert all(r.station == 5 and r.sample_years == 19 and r.low <= r.level <= r.high for r in found)
    peaks = {r.return_years: r.level for r in found if (r.kind, r.measure) == ("cold", "peak")}
    assert -60 < peaks[50] < peaks[10] < -12


def test_stations_are_fitted_in_several_tasks(spark):
    series = spark.range(12 * 366 * 20).selectExpr("id % 20 station", "date_add(date'2003-01-01', cast(id div 20 as int)) date")
    waves = spark.range(240).selectExpr(
        "'heat' kind", "id % 20 station", "make_date(cast(2003 + id div 20 as int), 7, 1) from_date", "5 + id * id % 17 duration_days",
        "30D + id * id % 13 max_temp_c", "cast(null as double) min_temp_c",
    )
    found = return_levels.wave_return_levels(series, waves).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.station for r in found}) == 20 and len({r.task for r in found}) > 3
