"""Streaming upkeep: a correction arriving in a later micro-batch splits or removes a
wave, an exact repeat changes nothing, and a replayed batch is skipped."""

from __future__ import annotations

import datetime as dt

from climate_spells import schemas
from climate_spells.streaming.upkeep import apply_wave_batch, current_waves

T1 = dt.datetime(2026, 7, 1, 8, 0, 0)
T2 = dt.datetime(2026, 7, 20, 8, 0, 0)


def _rows(spark, station, start, tx_values, loaded_at, source):
    # Made-up landed rows for the test.
    rows = []
    for i, tx in enumerate(tx_values):
        day = start + dt.timedelta(days=i)
        rows.append(
            (station, int(day.strftime("%Y%m%d")), 100, tx, None, None, None, None, None, None, None, source, i + 2, loaded_at)
        )
    return spark.createDataFrame(rows, schemas.LANDING)


def test_correction_retracts_and_repeats_change_nothing(spark, tmp_path):
    target = str(tmp_path)
    start = dt.date(2026, 6, 1)
    hot = [300, 300, 300, 260, 260, 260, 260]
    apply_wave_batch(spark, _rows(spark, 7, start, hot, T1, "landing/full/a.csv"), target)
    apply_wave_batch(spark, _rows(spark, 8, start, hot, T1, "landing/full/b.csv"), target)
    waves = {(r["station"], r["kind"], r["from_date"], r["duration_days"]) for r in current_waves(spark, f"{target}/waves").collect()}
    assert waves == {(7, "heat", start, 7), (8, "heat", start, 7)}
    # A later correction of station 7: two of the three tropical days were lower.
    corrected = [300, 250, 250, 260, 260, 260, 260]
    apply_wave_batch(spark, _rows(spark, 7, start, corrected, T2, "landing/corrections/a.csv"), target)
    waves = {(r["station"], r["kind"]) for r in current_waves(spark, f"{target}/waves").collect()}
    assert waves == {(8, "heat")}
    # The same batch replayed (as after a stop) and an exact repeat of an old delivery.
    apply_wave_batch(spark, _rows(spark, 7, start, hot, T1, "landing/full/a.csv"), target)
    apply_wave_batch(spark, _rows(spark, 7, start, hot, T1, "landing/full/a.csv"), target)
    waves = {(r["station"], r["kind"]) for r in current_waves(spark, f"{target}/waves").collect()}
    assert waves == {(8, "heat")}
    # A late day that extends station 8's wave.
    apply_wave_batch(spark, _rows(spark, 8, start + dt.timedelta(days=7), [310], T2, "landing/daily/b8.csv"), target)
    w8 = [r for r in current_waves(spark, f"{target}/waves").collect() if r["station"] == 8]
    assert [(r["from_date"], r["duration_days"], r["severe_days"]) for r in w8] == [(start, 8, 4)]
