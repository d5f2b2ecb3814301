"""Hand-checked detection cases: run labelling, NULL and gap behaviour, inclusive and
strict bounds, calendar runs. Days are given as tokens: a number is the day's value in
tenths of a degree, ``N`` a NULL, ``_`` a day with no row, ``a+b`` two rows on one date.
Rows pass through cleaning, so the 2003-01-01 cut-off applies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from climate_spells import schemas
from climate_spells.operators.observations import clean_observations
from climate_spells.operators.waves import (
    COLD_WAVE,
    HEAT_WAVE,
    find_calendar_waves,
    find_cold_waves,
    find_heat_waves,
)


def _raw_rows(station: int, start: dt.date, tokens: str, cold: bool):
    rows = []
    for i, token in enumerate(tokens.split()):
        day = start + dt.timedelta(days=i)
        if token == "_":
            continue
        for value in token.split("+"):
            if cold:
                tx, tn = value.split("/")
            else:
                tx, tn = value, "0"
            ymd = int(day.strftime("%Y%m%d"))
            rows.append((station, ymd, None if tx == "N" else int(tx), None if tn == "N" else int(tn)))
    return rows


def _series(spark, rows):
    raw = spark.createDataFrame(rows, "STN bigint, YYYYMMDD int, TX int, TN int").withColumns(
        {"source_file": F.lit("f"), "line_no": F.monotonically_increasing_id(), "loaded_at": F.current_timestamp()}
    )
    return clean_observations(raw)


HEAT = {
    "h1": ("2003-07-01", "250 250 300 300 300", [(1, 1, 5, 5, 3, 30.0)], [(1, 5)]),
    "h2": ("2003-07-01", "300 300 300 300", [], []),
    "h3": ("2003-07-01", "250 299 300 300 250", [], []),
    "h4": ("2003-07-01", "300 300 249 300 300 300", [], []),
    "h5": ("2003-07-01", "200 260 200 300 250 310 250 320 200", [(3, 4, 8, 5, 3, 32.0)], [(4, 8)]),
    "h6": (
        "2003-07-01",
        "300 300 300 250 250 100 250 250 310 320 330 340",
        [(1, 1, 5, 5, 3, 30.0), (3, 7, 12, 6, 4, 34.0)],
        [(1, 5), (7, 12)],
    ),
    "h7": ("2003-07-01", "300 300 _ 300 250 250", [(1, 1, 6, 5, 3, 30.0)], []),
    "h8": ("2003-07-01", "300 300 N 300 250 250", [(1, 1, 6, 5, 3, 30.0)], []),
    "h9": ("2003-07-01", "300 300 N 100 100 N 300 250 250", [(1, 1, 9, 5, 3, 30.0)], []),
    "h10": ("2003-07-01", "N 350 300 300 300 250 250", [(0, 3, 7, 5, 3, 30.0)], [(2, 7)]),
    "h11": ("2003-07-01", "100 N 300 300 300 250 250", [(0, 3, 7, 5, 3, 30.0)], [(3, 7)]),
    "h12": (
        "2003-07-01",
        "300 300 300 250 250 N 100 300 300 300 250 250",
        [(1, 1, 5, 5, 3, 30.0), (2, 8, 12, 5, 3, 30.0)],
        [(1, 5), (8, 12)],
    ),
    "h13": ("2003-07-01", "300 300+300 250 250", [(1, 1, 4, 5, 3, 30.0)], None),
    "h14": ("2003-07-01", "_", [], []),
    "h15": ("2003-07-01", "N 300 N 300 N 300 N 250 N 250", [(None, 2, 10, 5, 3, 30.0)], []),
}

COLD = {
    "c1": ("2003-02-01", "-1/-101 -1/-101 -1/-101 -1/-50 -1/-50", [(1, 1, 5, 5, 3, -0.1, -10.1)], [(1, 5)]),
    "c2": ("2003-02-01", "-10/-100 -10/-101 -10/-101 -10/-50 -10/-50", [], []),
    "c3": ("2003-02-01", "-10/-120 -10/-120 0/-120 -10/-120 -10/-120 -10/-120", [], []),
    "c4": ("2003-02-01", "-10/-120 -20/N -30/-150 -5/N -40/-110", [(1, 1, 5, 5, 3, -0.5, -15.0)], [(1, 5)]),
    "c5": ("2003-02-01", "-10/N -10/N -10/N -10/N -10/N", [], []),
    "c6": ("2003-12-30", "-10/-120 -10/-120 -10/-120 -10/-120 -10/-120", [(1, 1, 5, 5, 5, -1.0, -12.0)], [(1, 5)]),
    "c7": ("2002-12-31", "-5/-200 -10/-120 -10/-120 -10/-120 -10/-120 -10/-120", [(1, 2, 6, 5, 5, -1.0, -12.0)], [(2, 6)]),
}


def _day(start: dt.date, d: dt.date) -> int:
    return (d - start).days + 1


def _as_cases(rows, start):
    return sorted(
        (r["block"], _day(start, r["from_date"]), _day(start, r["to_date"]), *list(r)[4:]) for r in rows
    )


@pytest.mark.parametrize("case", sorted(HEAT))
def test_heat_case(spark, case):
    start_s, tokens, expected, calendar = HEAT[case]
    start = dt.date.fromisoformat(start_s)
    series = _series(spark, _raw_rows(260, start, tokens, cold=False)) if tokens != "_" else spark.createDataFrame(
        [], schemas.CLEAN_SERIES
    )
    got = _as_cases(find_heat_waves(series).collect(), start)
    assert got == sorted(expected, key=lambda r: (r[1])), case
    if calendar is not None:
        cal = find_calendar_waves(series, HEAT_WAVE).collect()
        assert sorted((_day(start, r["from_date"]), _day(start, r["to_date"])) for r in cal) == calendar


@pytest.mark.parametrize("case", sorted(COLD))
def test_cold_case(spark, case):
    start_s, tokens, expected, calendar = COLD[case]
    start = dt.date.fromisoformat(start_s)
    series = _series(spark, _raw_rows(260, start, tokens, cold=True))
    got = _as_cases(find_cold_waves(series).collect(), start)
    assert got == expected, case
    cal = find_calendar_waves(series, COLD_WAVE).collect()
    assert sorted((_day(start, r["from_date"]), _day(start, r["to_date"])) for r in cal) == calendar


def test_all_cases_together_give_the_same_waves(spark):
    """One station per case in one table: stations do not affect each other."""
    rows, expected = [], []
    for i, case in enumerate(sorted(HEAT)):
        start_s, tokens, exp, _ = HEAT[case]
        if tokens == "_":
            continue
        start = dt.date.fromisoformat(start_s)
        rows += _raw_rows(1000 + i, start, tokens, cold=False)
        expected += [(1000 + i, *e) for e in exp]
    waves = find_heat_waves(_series(spark, rows)).collect()
    start = dt.date(2003, 7, 1)
    got = sorted((r["station"], r["block"], _day(start, r["from_date"]), _day(start, r["to_date"]), *list(r)[4:]) for r in waves)
    assert got == sorted(expected, key=lambda r: (r[0], r[2]))
