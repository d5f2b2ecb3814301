"""Shifts of stations against their neighbours, on temperatures and places made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest

from climate_spells.operators.break_points import cut_series, nearest_stations, station_break_points

STATIONS = "stn bigint, lat double, lon double"


def _best_cuts(x: np.ndarray, least: int) -> list[int]:
    price = 5 * math.log(len(x)) * (np.diff(x) ** 2).mean() / 2
    ways = [c for k in range(len(x) // least) for c in combinations(range(1, len(x)), k) if min(np.diff([0, *c, len(x)])) >= least]
    cost = lambda c: sum(((p - p.mean()) ** 2).sum() for p in np.split(x, c)) + price * len(c)
    return list(min(ways, key=lambda c: (round(cost(c), 9), len(c))))


def test_cuts_equal_the_best_of_all_ways():
    rng, many = np.random.default_rng(6), 0
    for _ in range(300):
        x = np.repeat(rng.normal(0, 4, 6), rng.integers(1, 6, 6))[: rng.integers(6, 17)] + rng.normal(0, 0.5)
        x = x + rng.normal(0, 0.3, len(x))
        assert cut_series(x, 3) == _best_cuts(x, 3)
        many += len(cut_series(x, 3)) > 1
    assert many > 10
    assert cut_series(np.ones(60)) == [] and cut_series(np.arange(23.0)) == []


def test_nearest_stations_equal_all_distances(spark):
    rng = np.random.default_rng(1)
    places = [(i, float(rng.normal(50, 3)), float(rng.normal(5, 3))) for i in range(40)] + [(90, -40.0, 179.0), (91, 51.0, 5.0), (92, 51.0, 5.0)]
    space = {i: np.array([math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a)]) for i, lat, lon in places for a, b in [(math.radians(lat), math.radians(lon))]}
    expected = {(i, j) for i in space for j in sorted((k for k in space if k != i), key=lambda k: (round(float(((space[i] - space[k]) ** 2).sum()), 13), k))[:5]}
    found = nearest_stations(spark, spark.createDataFrame(places, STATIONS)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == 5 * len(places)
    assert nearest_stations(spark, spark.createDataFrame(places[:2], STATIONS)).count() == 2


def test_a_moved_station_is_found_and_others_are_left_alone(spark):
    rng, start = np.random.default_rng(3), dt.date(2003, 1, 1)
    days = np.arange(6 * 365)
    weather = 12 - 10 * np.cos(days / 58.1) + np.repeat(rng.normal(0, 4, len(days) // 5), 5)
    rows = []
    for s in range(7):
        own = weather + s + rng.normal(0, 1, len(days)) + (2.0 if s == 3 else 0) * (days >= 1096)
        rows += [(s, start + dt.timedelta(int(d)), None if (d + s) % 50 == 0 else float(own[d])) for d in days]
    series = spark.createDataFrame(rows, "station long, date date, max_temp_c double")
    stations = spark.createDataFrame([(s, 50 + s / 10, 5.0) for s in range(7)] + [(20, 50.0, 5.0), (21, None, None)], STATIONS)
    found = [r for r in station_break_points(spark, series, stations).collect() if abs(r.shift_c) > 1]
    assert [(r.station, r.month) for r in found] == [(3, dt.date(2006, 1, 1))]
    assert found[0].shift_c == pytest.approx(2, abs=0.5)
