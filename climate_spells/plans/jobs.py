"""Entry points: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``: ``daily_obs`` (landed
deliveries), ``export_files`` (a binary-file listing of station exports), ``stations``
(the registry) and ``wave_rules``. Every job returns a DataFrame; jobs whose work
includes writing tables write them into a fresh folder under the cluster's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spells import schemas
from climate_spells.functions.temperature import utc_timestamp
from climate_spells.operators import break_points
from climate_spells.operators import copied_stretches as copies
from climate_spells.operators import late_changes, quality, regional_events, return_levels, series_stats, spell_index
from climate_spells.operators import wave_stats, wave_trends
from climate_spells.operators.observations import clean_observations as clean_rows_of
from climate_spells.operators.observations import clean_with_lineage
from climate_spells.operators.observations import latest_daily_series as series_of
from climate_spells.operators.runs import label_runs
from climate_spells.operators.waves import (
    COLD_WAVE,
    HEAT_WAVE,
    day_flags as flags_of,
    find_calendar_waves,
    find_cold_waves,
    find_heat_waves,
    find_published_waves,
    find_row_and_calendar_waves,
    mark_wave_days,
    rule_wave_days as rule_wave_days_of,
    run_summary as run_summary_of,
    waves_for_rules as waves_for_rules_of,
)
from climate_spells.plans import publish, refresh
from climate_spells.plans.workspace import materialize, new_run_dir
from climate_spells.sources import exports
from climate_spells.sources.tables import current_path, load, read_table, write_table

# Load times used by the as-of jobs (UTC).
AS_OF = _dt.datetime(2026, 7, 1, tzinfo=_dt.timezone.utc)
LATER_LOAD = _dt.datetime(2027, 1, 9, tzinfo=_dt.timezone.utc)

# Station served by the interactive lookup job.
LOOKUP_STATION = 100


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "daily_obs")


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_of(_raw(spark, data_dir))


def _published(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_published_waves(_series(spark, data_dir))


# --- clean series -------------------------------------------------------------------


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows (no deduplication), written as the clean table and read back."""
    target = new_run_dir(spark, "clean_observations") + "/clean"
    write_table(clean_rows_of(_raw(spark, data_dir)), target)
    return read_table(spark, target, schemas.CLEAN_SERIES)


def latest_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station and date, newest delivery first."""
    return _series(spark, data_dir)


def first_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first series row: smallest station, then earliest date (a preview)."""
    return series_stats.first_observation(_series(spark, data_dir))


# --- detection ----------------------------------------------------------------------


def day_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series day with its heat, cold, tropical and high-frost conditions."""
    return flags_of(_series(spark, data_dir))


def run_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series day with its heat-candidate flag, the previous day's flag and the run id."""
    labelled = label_runs(_series(spark, data_dir), HEAT_WAVE.candidate())
    return labelled.select("station", "date", "candidate", "prev_candidate", "block")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every heat-candidate run, qualifying or not, before the wave minimums apply."""
    return run_summary_of(_series(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat waves per station: 5+ consecutive rows with max >= 25 °C, 3+ of them >= 30 °C."""
    return find_heat_waves(_series(spark, data_dir))


def cold_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cold waves per station: 5+ consecutive rows with max < 0 °C, 3+ with min < -10 °C."""
    return find_cold_waves(_series(spark, data_dir))


def heat_waves_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat waves where a missing day or a NULL maximum ends a run."""
    waves = find_calendar_waves(_series(spark, data_dir), HEAT_WAVE)
    return waves.withColumnRenamed("severe_days", "tropical_days").drop("min_temp_c")


def cold_waves_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cold waves where a missing day or a NULL maximum ends a run."""
    return find_calendar_waves(_series(spark, data_dir), COLD_WAVE).withColumnRenamed("severe_days", "high_frost_days")


def waves_for_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waves of every rule in the rule table, from one detection pass."""
    return waves_for_rules_of(_series(spark, data_dir), load(spark, data_dir, "wave_rules"))


def rule_wave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series days inside a wave of each rule of the rule table."""
    return rule_wave_days_of(_series(spark, data_dir), load(spark, data_dir, "wave_rules"))


def publish_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the series, then the heat and cold tables from it; return both combined."""
    run = new_run_dir(spark, "publish_waves")
    write_table(_series(spark, data_dir), f"{run}/series")
    return publish.publish_waves(spark, f"{run}/series", f"{run}/heat_waves", f"{run}/cold_waves")


def heat_waves_as_of(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Heat waves from only the rows landed by ``as_of``."""
    raw = _raw(spark, data_dir)
    return find_heat_waves(series_of(raw.where(F.col("loaded_at") <= utc_timestamp(as_of))))


def wave_changes_between_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat waves added, removed or changed between two load times."""
    return wave_stats.wave_changes(
        heat_waves_as_of(spark, data_dir, AS_OF), heat_waves_as_of(spark, data_dir, LATER_LOAD)
    )


# --- summaries over waves -----------------------------------------------------------


def waves_per_station_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind, station and start year: wave count, wave days, longest wave."""
    return wave_stats.waves_per_station_year(_published(spark, data_dir))


def annual_wave_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind and start year: stations with waves, waves, mean duration, peak temperature."""
    return wave_stats.annual_wave_summary(_published(spark, data_dir))


def longest_heat_waves_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten longest heat waves across all stations, ranked."""
    return wave_stats.longest_heat_waves(heat_waves(spark, data_dir), 10)


def station_wave_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind and station: the longest wave, the extreme temperature and the wave count."""
    return wave_stats.station_wave_extremes(_published(spark, data_dir))


def concurrent_wave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind and calendar date: how many stations were inside a wave."""
    return wave_stats.concurrent_wave_days(_published(spark, data_dir))


def province_heat_wave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-wave station-days per registry province and start year."""
    return wave_stats.province_heat_wave_days(heat_waves(spark, data_dir), load(spark, data_dir, "stations"))


def wave_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days between consecutive waves of one kind at a station."""
    return wave_stats.wave_gaps(_published(spark, data_dir))


def wave_day_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series with each day marked by the heat and cold wave covering it."""
    series = _series(spark, data_dir).select("station", "date", "max_temp_c", "min_temp_c")
    return mark_wave_days(series, {"heat": HEAT_WAVE, "cold": COLD_WAVE})


def wave_definition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where row-adjacent and calendar-adjacent heat waves differ, and how."""
    both = materialize(spark, find_row_and_calendar_waves(_series(spark, data_dir), HEAT_WAVE), "wave_definition_diff")
    return wave_stats.wave_definition_diff(
        both.where(F.col("definition") == "row"), both.where(F.col("definition") == "calendar")
    )


def enriched_heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat waves with the station's registry name, province and position."""
    return wave_stats.enrich_with_registry(heat_waves(spark, data_dir), load(spark, data_dir, "stations"))


def regional_heat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat waves of stations within 200 km that overlap in time, joined into events."""
    return regional_events.regional_heat_events(spark, heat_waves(spark, data_dir), load(spark, data_dir, "stations"))


def wave_day_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind and station: whether wave days become more or fewer over the years, and how fast."""
    series = materialize(spark, _series(spark, data_dir), "wave_day_trends")
    return wave_trends.wave_day_trends(series, find_published_waves(series))


def wave_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind and station: the wave length and peak to expect once in 10 and in 50 years."""
    series = materialize(spark, _series(spark, data_dir), "wave_return_levels")
    published = materialize(spark, find_published_waves(series), "wave_return_levels")
    return return_levels.wave_return_levels(series, published)


def station_wave_lookup(spark: SparkSession, data_dir: str, station: int = LOOKUP_STATION) -> DataFrame:
    """All waves of one station; the station filter is pushed to the landed-row scan."""
    raw = _raw(spark, data_dir).where(F.col("STN") == F.lit(station))
    return publish.station_waves(find_published_waves(series_of(raw)), station)


# --- summaries over the series ------------------------------------------------------


def monthly_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly temperature summary per station."""
    return series_stats.monthly_station_summary(_series(spark, data_dir))


def daily_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and calendar day: years observed and long-run mean max and min."""
    return series_stats.daily_climatology(_series(spark, data_dir))


def yearly_hottest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's hottest and coldest day of every year."""
    return series_stats.yearly_hottest_day(_series(spark, data_dir))


def temperature_threshold_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: summer, tropical, ice and high-frost days."""
    return series_stats.temperature_threshold_days(_series(spark, data_dir))


def spell_duration_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: days in warm and cold spells, against the station's own climate."""
    return spell_index.spell_duration_index(materialize(spark, _series(spark, data_dir), "spell_duration_index"))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: series span, days present and missing, NULL temperature days."""
    return series_stats.station_coverage(_series(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of max and min per station."""
    return series_stats.approx_temperature_quantiles(_series(spark, data_dir))


# --- data quality -------------------------------------------------------------------


def repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station days delivered more than once, and whether the deliveries disagree."""
    return quality.repeated_observations(clean_with_lineage(_raw(spark, data_dir)))


def invalid_date_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows, written to a side table and read back."""
    target = new_run_dir(spark, "invalid_date_rows") + "/quarantine"
    write_table(quality.invalid_date_rows(_raw(spark, data_dir)), target)
    return spark.read.parquet(current_path(spark, target))


def inconsistent_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series days with the -999.9 sentinel or a maximum below the minimum."""
    return quality.inconsistent_extremes(_series(spark, data_dir))


def correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station days whose temperatures a later delivery revised."""
    return quality.correction_report(clean_with_lineage(_raw(spark, data_dir)))


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: newest observed day, newest load time, and the lag between them."""
    return quality.data_freshness(clean_with_lineage(_raw(spark, data_dir)))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries landed two weeks or more after their last observed day, and how many of
    their rows are still the newest for their day."""
    return quality.late_deliveries(clean_with_lineage(_raw(spark, data_dir)))


def station_break_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a station's temperatures shift against its neighbours'."""
    series = materialize(spark, _series(spark, data_dir), "station_break_points")
    return break_points.station_break_points(spark, series, load(spark, data_dir, "stations"))


def copied_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of equal stretches of 30 days or more at two stations or in two periods."""
    return copies.copied_stretches(spark, _series(spark, data_dir))


def late_delivery_wave_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The waves that each late delivery created, extended or removed when it landed."""
    return late_changes.late_delivery_wave_changes(spark, _raw(spark, data_dir))


def unregistered_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations reporting without a registry row, and registry rows that never report."""
    return quality.unregistered_stations(_raw(spark, data_dir), load(spark, data_dir, "stations"))


# --- serving and export -------------------------------------------------------------


def _published_table(spark: SparkSession, data_dir: str, kind: str) -> str:
    run = new_run_dir(spark, f"list_{kind}_waves")
    waves = heat_waves(spark, data_dir) if kind == "heat" else cold_waves(spark, data_dir)
    write_table(waves, f"{run}/{kind}_waves")
    return f"{run}/{kind}_waves"


def list_heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published heat table as a listing of at most 1,000 rows."""
    return publish.list_waves(spark, _published_table(spark, data_dir, "heat"), "heat")


def list_cold_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published cold table as a listing of at most 1,000 rows."""
    return publish.list_waves(spark, _published_table(spark, data_dir, "cold"), "cold")


def wave_records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every heat wave as one JSON record with the published field labels, written as JSON lines."""
    target = new_run_dir(spark, "wave_records_json") + "/records"
    publish.export_json_records(heat_waves(spark, data_dir), schemas.HEAT_WAVE_LABELS, target)
    return _records(spark, target)


def _records(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.text(current_path(spark, target)).withColumnRenamed("value", "record")


def cold_wave_records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cold wave as one JSON record with the published field labels, written as JSON lines."""
    target = new_run_dir(spark, "cold_wave_records_json") + "/records"
    publish.export_json_records(cold_waves(spark, data_dir), schemas.COLD_WAVE_LABELS, target)
    return _records(spark, target)


def rule_wave_records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The waves of every rule of the rule table as JSON records with the rule's name."""
    target = new_run_dir(spark, "rule_wave_records_json") + "/records"
    names = load(spark, data_dir, "wave_rules").select("rule_id", F.col("name").alias("rule"))
    named = waves_for_rules(spark, data_dir).join(names, "rule_id").select(*schemas.RULE_WAVE_LABELS)
    publish.export_json_records(named, schemas.RULE_WAVE_LABELS, target)
    return _records(spark, target)


def publish_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both wave kinds as headered CSV tables under the published labels, read back."""
    run = new_run_dir(spark, "publish_labelled_csv")
    series = materialize(spark, _series(spark, data_dir), "publish_labelled_csv")
    return publish.publish_labelled_csv(spark, series, f"{run}/heat_waves_csv", f"{run}/cold_waves_csv")


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat waves written as headered CSV, then read back with the declared schema."""
    target = new_run_dir(spark, "csv_roundtrip") + "/heat_waves_csv"
    write_table(heat_waves(spark, data_dir), target, fmt="csv")
    return read_table(spark, target, schemas.HEAT_WAVES, fmt="csv")


# --- export files -------------------------------------------------------------------


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "export_files")


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every export member, numbered from 1."""
    return exports.archive_scan(_files(spark, data_dir))


def preamble_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines after each export member's header line."""
    return exports.preamble_skip(_files(spark, data_dir))


def header_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export member's column names by position."""
    return exports.header_columns(_files(spark, data_dir))


def padded_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of every export member split into trimmed fields."""
    return exports.padded_csv_scan(_files(spark, data_dir))


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: whether it can be ingested, and why not."""
    return exports.validate_export_files(_files(spark, data_dir))


def export_header_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column layouts found across export files (names, files, positions)."""
    return exports.export_header_inventory(_files(spark, data_dir))


def duplicate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files dropped more than once with identical bytes, and the copy to keep."""
    return exports.duplicate_export_files(_files(spark, data_dir))


def ingest_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of every valid export file, written as the raw table and read back; failing
    files are written to a quarantine table with their status."""
    run = new_run_dir(spark, "ingest_station_files")
    raw, quarantined = exports.ingest_with_quarantine(_files(spark, data_dir))
    write_table(quarantined, f"{run}/quarantine")
    write_table(raw, f"{run}/raw")
    return read_table(spark, f"{run}/raw", schemas.RAW_OBSERVATIONS)


def ingest_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of every valid export file with every source column, written as a raw
    table and read back; failing files are written to a quarantine table."""
    run = new_run_dir(spark, "ingest_all_columns")
    files = _files(spark, data_dir)
    write_table(exports.validate_export_files(files).where("status != 'ok'"), f"{run}/quarantine")
    rows = exports.ingest_all_columns(files)
    write_table(rows, f"{run}/raw")
    return read_table(spark, f"{run}/raw", rows.schema)


# --- landing, merging and the daily refresh -------------------------------------------


def _landing_table(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/daily_obs.parquet"


def land_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows appended to the landing table from export files not landed yet."""
    run = new_run_dir(spark, "land_export_files")
    return refresh.land_export_files(spark, _files(spark, data_dir), [_landing_table(data_dir), f"{run}/landing"], run)


def merge_deliveries_into_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored series after merging every delivery."""
    run = new_run_dir(spark, "merge_deliveries_into_series")
    refresh.merge_deliveries(spark, _raw(spark, data_dir), f"{run}/series", f"{run}/merged")
    return refresh.series_table(spark, f"{run}/series")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land new export files next to the landed rows, rebuild the series, publish waves."""
    run = new_run_dir(spark, "full_refresh")
    return refresh.full_refresh(spark, _files(spark, data_dir), [_landing_table(data_dir)], run)
