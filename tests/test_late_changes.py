"""Waves changed by late deliveries, against SQL that rebuilds whole series for each, on
deliveries made up for the test: corrections, blanks, repeats and gaps in random order."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from climate_spells.operators import duckdb_sql, late_changes

from frames import assert_same, duckdb_rows, spark_rows

SCHEMA = "STN bigint, YYYYMMDD int, TN int, TX int, source_file string, line_no bigint, loaded_at timestamp"


def _deliveries(seed: int) -> list[tuple]:
    """Two stations over 80 days of quickly turning weather, delivered in pieces again and again."""
    rng, rows = np.random.default_rng(seed), []
    start, landed = dt.date(2020, 1, 1), dt.datetime(2020, 2, 1, tzinfo=dt.timezone.utc)
    weather = np.repeat(rng.choice([-120, 150, 310], 40), rng.integers(2, 12, 40))
    for i in range(60):
        first, days = (0, 80) if i == 0 else (int(rng.integers(80)), int(rng.integers(1, 7)))
        for station in (1, 2) if i == 0 else (int(rng.integers(1, 3)),):
            for k, day in enumerate(range(first, min(first + days, 80))):
                date, change = start + dt.timedelta(day), rng.integers(6)
                high = None if change == 0 else int(rng.choice([-120, 310])) if change == 1 and i else int(weather[day])
                if i or rng.random() < 0.9:
                    rows.append((station, int(f"{date:%Y%m%d}"), None if high is None else high - 60, high, f"f{rng.integers(9)}-{i}", k + 100 * station, landed))
        landed += dt.timedelta(days=int(rng.integers(3)))
    return rows + rows[:50]


@pytest.mark.parametrize("seed,margin", [(1, 400), (3, 3), (5, 0)])
def test_changes_equal_full_rebuilds(spark, tmp_path, data_root, seed, margin):
    raw = spark.createDataFrame(_deliveries(seed), SCHEMA)
    raw.coalesce(1).write.parquet(str(tmp_path / "daily_obs"))
    (part,) = (tmp_path / "daily_obs").glob("*.parquet")
    part.rename(tmp_path / "daily_obs.parquet")
    for name in ("stations", "wave_rules", "export_files"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_root}/sf0.001/{name}.parquet")
    expected = duckdb_rows(str(tmp_path), duckdb_sql.LATE_DELIVERY_WAVE_CHANGES_SQL)
    assert {row[6] for row in expected[1]} == {"created", "extended", "removed"}
    assert_same(spark_rows(late_changes.late_delivery_wave_changes(spark, raw, margin)), expected)


def test_no_deliveries_give_no_changes(spark):
    assert late_changes.late_delivery_wave_changes(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_replayed_periods_are_not_broadcast(spark, capsys):
    """A few bytes of periods become very many rows, too many for every task to hold."""
    raw = spark.createDataFrame(_deliveries(1), SCHEMA)
    versions = late_changes.station_day_versions(raw)
    edges = "date'2019-01-01' start", "date'2021-01-01' stop"
    zones = versions.where("late").selectExpr("since at", "station", *edges).distinct()
    late_changes._replay(spark.createDataFrame(versions.collect(), versions.schema), spark.createDataFrame(zones.collect(), zones.schema)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
