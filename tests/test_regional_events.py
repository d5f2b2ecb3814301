"""Heat waves joined into regional events, on waves and stations made up for the tests."""

from __future__ import annotations

import datetime as dt

from climate_spells.operators.regional_events import nearby_stations, regional_heat_events

STATIONS = "stn bigint, lat double, lon double"
WAVES = "station bigint, from_date date, to_date date, duration_days bigint, max_temp_c double"


def _july(day: int) -> dt.date:
    return dt.date(2006, 7, day)


def test_neighbours_across_the_date_line_and_the_pole(spark):
    rows = [(1, 0.0, 179.9), (2, 0.0, -179.9), (3, 89.9, 0.0), (4, 89.9, 180.0), (5, 0.0, 170.0), (6, None, None)]
    found = nearby_stations(spark.createDataFrame(rows, STATIONS), 100).collect()
    assert sorted(map(tuple, found)) == [(1, 2), (2, 1), (3, 4), (4, 3)]


def test_waves_connect_through_other_waves(spark):
    # A degree of latitude is 111 km: 1 and 3 are too far apart, but 2 is near both.
    stations = spark.createDataFrame([(1, 50.0, 5.0), (2, 51.5, 5.0), (3, 53.0, 5.0)], STATIONS)
    waves = [
        (1, _july(10), _july(15), 6, 31.0),
        (2, _july(15), _july(20), 6, 33.0),
        (3, _july(10), _july(16), 5, 32.0),
        (1, _july(21), _july(26), 6, 30.0),  # starts the day after that of station 2 ends
        (9, _july(10), _july(15), 6, 35.0),  # not in the registry
    ]
    found = regional_heat_events(spark, spark.createDataFrame(waves, WAVES), stations).collect()
    assert sorted(map(tuple, found)) == [
        (1, _july(10), _july(20), [1, 2, 3], 3, 17, 33.0),
        (1, _july(21), _july(26), [1], 1, 6, 30.0),
        (9, _july(10), _july(15), [9], 1, 6, 35.0),
    ]


def test_no_waves_give_no_events(spark):
    assert regional_heat_events(spark, spark.createDataFrame([], WAVES), spark.createDataFrame([], STATIONS)).count() == 0
