"""Copied stretches against all pairs of equal days, on temperatures made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np

from climate_spells.operators.copied_stretches import copied_stretches, equal_runs, fingerprints

SCHEMA = "station long, date date, max_temp_c double, min_temp_c double"


def _expected(rows: list[tuple]) -> list[tuple]:
    value = {(s, d): (high, low) for s, d, high, low in rows}
    places = defaultdict(list)
    for place, v in sorted(value.items(), key=lambda x: x[0]):
        places[v].append(place)
    found, day = [], dt.timedelta(1)
    for same in places.values():
        for i, (s, d) in enumerate(same):
            for t, e in same[i + 1 :]:
                before = value.get((s, d - day)), value.get((t, e - day))
                if before[0] is not None and before[0] == before[1]:
                    continue
                n = 1
                while (s, d + n * day) in value and value[(s, d + n * day)] == value.get((t, e + n * day)):
                    n += 1
                if n >= 30 and len({value[(s, d + k * day)] for k in range(n)}) >= 10:
                    found.append((s, d, t, e, n))
    return sorted(found)


def test_copies_equal_those_of_all_pairs(spark):
    rng, start = np.random.default_rng(8), dt.date(2010, 1, 1)
    weather = {s: [(float(x), None if x % 7 == 0 else float(x - 5)) for x in np.repeat(rng.integers(0, 60, 500), rng.integers(1, 4, 500))[:500]] for s in range(4)}
    weather[1][100:140] = weather[0][20:60]  # another station, other dates
    weather[2][100:130] = weather[0][100:130]  # the same dates, exactly thirty
    weather[2][300:329] = weather[0][300:329]  # too short, unless its neighbours agree
    weather[3][400:460] = weather[3][10:70]  # another period
    weather[3][200:260] = weather[1][95:155]  # a copy of a copy
    for s in (0, 1, 2):
        weather[s][430:490] = [(None, None)] * 60  # an outage, and a stuck sensor
    weather[1][340:400] = weather[0][340:400] = [(float(k // 6), 1.0) for k in range(54)] + [(9.0, 1.0)] * 6
    rows = [(s, start + dt.timedelta(i), *v) for s, days in weather.items() for i, v in enumerate(days) if (s, i) not in {(3, 430), (1, 120)}]
    expected = _expected(rows)
    assert len(expected) >= 5
    assert sorted(map(tuple, copied_stretches(spark, spark.createDataFrame(rows, SCHEMA)).collect())) == expected
    assert copied_stretches(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_fingerprints_are_numbers_that_tell_missing_values_apart(spark):
    days = [(s, dt.date(2010, 1, 1) + dt.timedelta(k), float(k), float(k)) for s in (1, 2, 3, 4) for k in range(8)]
    days = [(s, d, None if (s, high) == (2, 5.0) else high, None if (s, low) in {(3, 5.0)} else low) for s, d, high, low in days]
    found = fingerprints(equal_runs(spark.createDataFrame(days, SCHEMA))).select("station", "print", "print2")
    assert {kind for _, kind in found.dtypes} == {"bigint"}
    prints = {r.station: (r["print"], r.print2) for r in found.collect()}
    assert prints[1] == prints[4] and len(set(prints.values())) == 3
