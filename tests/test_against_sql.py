"""Every job that has a SQL statement of its result returns the same rows as DuckDB
running that statement over the same tables."""

from __future__ import annotations

import os

import pytest

from climate_spells.operators import duckdb_sql as sql
from climate_spells.plans import jobs

from frames import assert_same, duckdb_rows, spark_rows

CASES = {
    "clean_observations": sql.CLEAN_OBSERVATIONS_SQL,
    "latest_daily_series": sql.LATEST_DAILY_SERIES_SQL,
    "first_observation": sql.FIRST_OBSERVATION_SQL,
    "day_flags": sql.DAY_FLAGS_SQL,
    "run_labels": sql.RUN_LABELS_SQL,
    "run_summary": sql.RUN_SUMMARY_SQL,
    "heat_waves": sql.HEAT_WAVES_SQL,
    "cold_waves": sql.COLD_WAVES_SQL,
    "heat_waves_calendar": sql.HEAT_WAVES_CALENDAR_SQL,
    "cold_waves_calendar": sql.COLD_WAVES_CALENDAR_SQL,
    "publish_waves": sql.PUBLISH_WAVES_SQL,
    "list_heat_waves": sql.LIST_HEAT_WAVES_SQL,
    "list_cold_waves": sql.LIST_COLD_WAVES_SQL,
    "station_wave_lookup": sql.STATION_WAVE_LOOKUP_SQL,
    "waves_for_rules": sql.WAVES_FOR_RULES_SQL,
    "waves_per_station_year": sql.WAVES_PER_STATION_YEAR_SQL,
    "annual_wave_summary": sql.ANNUAL_WAVE_SUMMARY_SQL,
    "longest_heat_waves_top10": sql.LONGEST_HEAT_WAVES_TOP10_SQL,
    "station_wave_extremes": sql.STATION_WAVE_EXTREMES_SQL,
    "concurrent_wave_days": sql.CONCURRENT_WAVE_DAYS_SQL,
    "province_heat_wave_days": sql.PROVINCE_HEAT_WAVE_DAYS_SQL,
    "wave_gaps": sql.WAVE_GAPS_SQL,
    "wave_day_series": sql.WAVE_DAY_SERIES_SQL,
    "wave_definition_diff": sql.WAVE_DEFINITION_DIFF_SQL,
    "enriched_heat_waves": sql.ENRICHED_HEAT_WAVES_SQL,
    "regional_heat_events": sql.REGIONAL_HEAT_EVENTS_SQL,
    "monthly_station_summary": sql.MONTHLY_STATION_SUMMARY_SQL,
    "daily_climatology": sql.DAILY_CLIMATOLOGY_SQL,
    "yearly_hottest_day": sql.YEARLY_HOTTEST_DAY_SQL,
    "temperature_threshold_days": sql.TEMPERATURE_THRESHOLD_DAYS_SQL,
    "station_coverage": sql.STATION_COVERAGE_SQL,
    "repeated_observations": sql.REPEATED_OBSERVATIONS_SQL,
    "invalid_date_rows": sql.INVALID_DATE_ROWS_SQL,
    "inconsistent_extremes": sql.INCONSISTENT_EXTREMES_SQL,
    "correction_report": sql.CORRECTION_REPORT_SQL,
    "data_freshness": sql.DATA_FRESHNESS_SQL,
    "unregistered_stations": sql.UNREGISTERED_STATIONS_SQL,
    "heat_waves_as_of": sql.HEAT_WAVES_AS_OF_SQL,
    "wave_changes_between_loads": sql.WAVE_CHANGES_BETWEEN_LOADS_SQL,
    "csv_roundtrip": sql.HEAT_WAVES_SQL,
    "rule_wave_days": sql.RULE_WAVE_DAYS_SQL,
    "late_deliveries": sql.LATE_DELIVERIES_SQL,
    "copied_stretches": sql.COPIED_STRETCHES_SQL,
    "late_delivery_wave_changes": sql.LATE_DELIVERY_WAVE_CHANGES_SQL,
    "spell_duration_index": sql.SPELL_DURATION_INDEX_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    actual = spark_rows(getattr(jobs, name)(spark, data_dir))
    expected = duckdb_rows(data_dir, CASES[name])
    assert_same(actual, expected)
