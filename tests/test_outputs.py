"""Published tables: reads with declared schemas, listings, JSON records, CSV round trips."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from climate_spells import schemas
from climate_spells.plans import jobs
from climate_spells.plans.publish import LISTING_LIMIT, export_json_records, list_waves
from climate_spells.sources.tables import MissingTableError, read_table, write_table

from frames import normalise


def _heat_rows(n: int):
    base = dt.date(2003, 7, 1)
    return [
        (1000 + i % 7, None if i == 0 else 2 * i + 1, base + dt.timedelta(days=10 * i), base + dt.timedelta(days=10 * i + 4), 5, 3, 30.0 + i % 5)
        for i in range(n)
    ]


def test_o1_missing_table_raises_typed_error(spark, scratch):
    with pytest.raises(MissingTableError) as err:
        list_waves(spark, f"{scratch}/nothing_here", "heat")
    assert "nothing_here" in str(err.value)


def test_o2_empty_table_keeps_its_schema(spark, scratch):
    write_table(spark.createDataFrame([], schemas.COLD_WAVES), f"{scratch}/cold")
    listing = list_waves(spark, f"{scratch}/cold", "cold")
    assert listing.count() == 0
    assert listing.schema == schemas.COLD_WAVES


def test_o3_listing_takes_first_thousand_by_station_and_start(spark, scratch):
    rows = _heat_rows(LISTING_LIMIT + 1)
    write_table(spark.createDataFrame(rows, schemas.HEAT_WAVES), f"{scratch}/heat")
    got = [(r["station"], r["from_date"]) for r in list_waves(spark, f"{scratch}/heat", "heat").collect()]
    expected = sorted((r[0], r[2]) for r in rows)[:LISTING_LIMIT]
    assert got == expected


def test_o4_second_write_replaces_the_first(spark, scratch):
    path = f"{scratch}/heat"
    write_table(spark.createDataFrame(_heat_rows(5), schemas.HEAT_WAVES), path)
    write_table(spark.createDataFrame(_heat_rows(2), schemas.HEAT_WAVES), path)
    assert read_table(spark, path, schemas.HEAT_WAVES).count() == 2


def test_o5_json_records_keep_null_and_iso_dates(spark, scratch):
    df = spark.createDataFrame([(260, None, dt.date(2003, 7, 2), dt.date(2003, 7, 10), 5, 3, 30.0)], schemas.HEAT_WAVES)
    records = export_json_records(df, schemas.HEAT_WAVE_LABELS, f"{scratch}/json")
    record = json.loads(records.first()["record"])
    assert record == {
        "station": 260,
        "block": None,
        "From Date": "2003-07-02",
        "To Date incl": "2003-07-10",
        "Duration in days": 5,
        "Tropical Days": 3,
        "Max Temperature": 30.0,
    }
    written = [json.loads(r["value"]) for r in spark.read.text(f"{scratch}/json").collect()]
    assert written == [record]


def test_csv_round_trip_is_lossless_with_null_block(spark, scratch):
    df = spark.createDataFrame(_heat_rows(20), schemas.HEAT_WAVES)
    write_table(df, f"{scratch}/csv", fmt="csv")
    back = read_table(spark, f"{scratch}/csv", schemas.HEAT_WAVES, fmt="csv")
    assert back.schema == schemas.HEAT_WAVES
    assert normalise(back.collect()) == normalise(df.collect())


def test_csv_read_fails_on_header_mismatch(spark, scratch):
    write_table(spark.createDataFrame(_heat_rows(3), schemas.HEAT_WAVES), f"{scratch}/csv", fmt="csv")
    with pytest.raises(Exception):
        read_table(spark, f"{scratch}/csv", schemas.COLD_WAVES, fmt="csv").collect()


def test_empty_csv_reads_back_typed(spark, scratch):
    write_table(spark.createDataFrame([], schemas.HEAT_WAVES), f"{scratch}/csv", fmt="csv")
    back = read_table(spark, f"{scratch}/csv", schemas.HEAT_WAVES, fmt="csv")
    assert back.count() == 0 and back.schema == schemas.HEAT_WAVES


def test_wave_records_match_heat_waves(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    records = [json.loads(r["record"]) for r in jobs.wave_records_json(spark, data_dir).collect()]
    heat = jobs.heat_waves(spark, data_dir).collect()
    expected = [
        {
            "station": r["station"],
            "block": r["block"],
            "From Date": r["from_date"].isoformat(),
            "To Date incl": r["to_date"].isoformat(),
            "Duration in days": r["duration_days"],
            "Tropical Days": r["tropical_days"],
            "Max Temperature": r["max_temp_c"],
        }
        for r in heat
    ]

    def key(d):
        return d["station"], d["From Date"]

    assert sorted(records, key=key) == sorted(expected, key=key)
