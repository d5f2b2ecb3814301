"""Random series against a sequential model of the run rules, and invariants of the
detector: stations do not affect each other, row order and partitioning do not matter,
waves of one kind never overlap, and on complete data the duration equals the span."""

from __future__ import annotations

import datetime as dt
import random

from climate_spells import schemas
from climate_spells.operators.waves import COLD_WAVE, HEAT_WAVE, WaveRule, find_calendar_waves, find_waves

from frames import normalise

START = dt.date(2003, 1, 1)


def _model(days: list[tuple[dt.date, float | None, float | None]], rule: WaveRule):
    """The run rules, row by row: lag with a false default, a NULL-propagating change
    flag, a running sum that skips NULLs, then grouping of candidate rows by run id."""
    ops = {">=": lambda a, b: a >= b, ">": lambda a, b: a > b, "<": lambda a, b: a < b, "<=": lambda a, b: a <= b}

    def test(value, op, threshold):
        return None if value is None else ops[op](value, threshold)

    rows = []
    prev, block = False, None
    for date, mx, mn in sorted(days):
        values = {"max_temp_c": mx, "min_temp_c": mn}
        c = test(values[rule.day_column], rule.day_op, rule.day_threshold)
        changed = None if c is None or prev is None else int(c != prev)
        if changed is not None:
            block = (block or 0) + changed
        rows.append((date, mx, mn, c, block, test(values[rule.severe_column], rule.severe_op, rule.severe_threshold)))
        prev = c
    groups: dict = {}
    for date, mx, mn, c, block, severe in rows:
        if c:
            groups.setdefault(block, []).append((date, mx, mn, severe))
    out = []
    for block, g in groups.items():
        severe = sum(1 for r in g if r[3])
        if len(g) >= rule.min_days and severe >= rule.min_severe_days:
            maxs = [r[1] for r in g if r[1] is not None]
            mins = [r[2] for r in g if r[2] is not None]
            out.append(
                (block, min(r[0] for r in g), max(r[0] for r in g), len(g), severe,
                 max(maxs) if maxs else None, min(mins) if mins else None)
            )
    return out


def _random_station(rng: random.Random, kind: str):
    days, date = [], START
    warm = kind == "heat"
    for _ in range(rng.randint(0, 120)):
        date += dt.timedelta(days=rng.choice([1, 1, 1, 1, 1, 1, 2, 3]))
        if warm:
            mx = rng.choice([None] + [v / 10 for v in (240, 249, 250, 260, 299, 300, 310, 350, 100)])
        else:
            mx = rng.choice([None] + [v / 10 for v in (5, 0, -1, -10, -50, -100)])
        mn = rng.choice([None, -15.0, -10.1, -10.0, -5.0, 2.0])
        days.append((date, mx, mn))
    return days


def _dataset(seed: int, kind: str, n_stations: int = 300):
    rng = random.Random(seed)
    stations = {s: _random_station(rng, kind) for s in range(n_stations)}
    rows = [(s, d, mx, mn) for s, days in stations.items() for d, mx, mn in days]
    return stations, rows


def test_detector_matches_sequential_model(spark):
    for kind, rule in (("heat", HEAT_WAVE), ("cold", COLD_WAVE)):
        stations, rows = _dataset(7 if kind == "heat" else 11, kind)
        series = spark.createDataFrame(rows, schemas.CLEAN_SERIES)
        got = find_waves(series, rule).collect()
        expected = [(s, *w) for s, days in stations.items() for w in _model(days, rule)]
        assert normalise(tuple(r) for r in got) == normalise(expected), kind


def test_rule_table_rules_match_the_model(spark):
    rule = WaveRule("frost_spell", "min_temp_c", "<", -5.0, "min_temp_c", "<", -10.0, 3, 1)
    stations, rows = _dataset(5, "cold")
    series = spark.createDataFrame(rows, schemas.CLEAN_SERIES)
    expected = [(s, *w) for s, days in stations.items() for w in _model(days, rule)]
    assert normalise(tuple(r) for r in find_waves(series, rule).collect()) == normalise(expected)


def test_order_and_partitioning_do_not_matter(spark):
    _, rows = _dataset(3, "heat")
    base = spark.createDataFrame(rows, schemas.CLEAN_SERIES)
    shuffled = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), schemas.CLEAN_SERIES).repartition(13)
    assert normalise(find_waves(base, HEAT_WAVE).collect()) == normalise(find_waves(shuffled, HEAT_WAVE).collect())


def test_waves_never_overlap_and_complete_data_spans_equal_durations(spark):
    stations, rows = _dataset(9, "heat")
    series = spark.createDataFrame(rows, schemas.CLEAN_SERIES)
    waves = find_waves(series, HEAT_WAVE).orderBy("station", "from_date").collect()
    last: dict = {}
    for w in waves:
        if w["station"] in last:
            assert w["from_date"] > last[w["station"]]
        last[w["station"]] = w["to_date"]
    # Complete data: every day present, no NULL maximum.
    dense = [(s, START + dt.timedelta(days=i), float(random.Random(s * 1000 + i).choice([20, 26, 31])), 0.0)
             for s in range(50) for i in range(60)]
    dense_df = spark.createDataFrame(dense, schemas.CLEAN_SERIES)
    for w in find_waves(dense_df, HEAT_WAVE).collect():
        assert (w["to_date"] - w["from_date"]).days + 1 == w["duration_days"]
    row_waves = {(w["station"], w["from_date"]) for w in find_waves(dense_df, HEAT_WAVE).collect()}
    cal_waves = {(w["station"], w["from_date"]) for w in find_calendar_waves(dense_df, HEAT_WAVE).collect()}
    assert row_waves == cal_waves
