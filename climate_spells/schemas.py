"""Declared schemas of every table the package reads or writes.

Tables between steps are written with these schemas and read back with them, so
nothing depends on CSV type inference (which turns a small ``bigint`` into ``int``,
an all-NULL column into ``string`` and an empty table into all strings).
"""

from __future__ import annotations

from pyspark.sql import types as T

CLEAN_SERIES = T.StructType(
    [
        T.StructField("station", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("max_temp_c", T.DoubleType()),
        T.StructField("min_temp_c", T.DoubleType()),
    ]
)

DAILY_SERIES = T.StructType(CLEAN_SERIES.fields + [T.StructField("loaded_at", T.TimestampType())])

HEAT_WAVES = T.StructType(
    [
        T.StructField("station", T.LongType()),
        T.StructField("block", T.LongType()),
        T.StructField("from_date", T.DateType()),
        T.StructField("to_date", T.DateType()),
        T.StructField("duration_days", T.LongType()),
        T.StructField("tropical_days", T.LongType()),
        T.StructField("max_temp_c", T.DoubleType()),
    ]
)

COLD_WAVES = T.StructType(
    [
        T.StructField("station", T.LongType()),
        T.StructField("block", T.LongType()),
        T.StructField("from_date", T.DateType()),
        T.StructField("to_date", T.DateType()),
        T.StructField("duration_days", T.LongType()),
        T.StructField("high_frost_days", T.LongType()),
        T.StructField("max_temp_c", T.DoubleType()),
        T.StructField("min_temp_c", T.DoubleType()),
    ]
)

PUBLISHED_WAVES = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("station", T.LongType()),
        T.StructField("block", T.LongType()),
        T.StructField("from_date", T.DateType()),
        T.StructField("to_date", T.DateType()),
        T.StructField("duration_days", T.LongType()),
        T.StructField("severe_days", T.LongType()),
        T.StructField("max_temp_c", T.DoubleType()),
        T.StructField("min_temp_c", T.DoubleType()),
    ]
)

# Landing table: one row per data line of a delivered station file.
LANDING = T.StructType(
    [
        T.StructField("STN", T.LongType()),
        T.StructField("YYYYMMDD", T.IntegerType()),
        T.StructField("TN", T.IntegerType()),
        T.StructField("TX", T.IntegerType()),
        T.StructField("TG", T.IntegerType()),
        T.StructField("RH", T.IntegerType()),
        T.StructField("SQ", T.IntegerType()),
        T.StructField("UG", T.IntegerType()),
        T.StructField("PG", T.IntegerType()),
        T.StructField("FG", T.IntegerType()),
        T.StructField("RMK", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RAW_OBSERVATIONS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("STN", T.LongType()),
        T.StructField("YYYYMMDD", T.IntegerType()),
        T.StructField("TN", T.IntegerType()),
        T.StructField("TX", T.IntegerType()),
        T.StructField("TG", T.StringType()),
        T.StructField("RH", T.StringType()),
        T.StructField("SQ", T.StringType()),
        T.StructField("UG", T.StringType()),
    ]
)

# Column labels of the published heat-wave and cold-wave result files, for exports whose
# consumers expect those names.
HEAT_WAVE_LABELS = {
    "station": "station",
    "block": "block",
    "from_date": "From Date",
    "to_date": "To Date incl",
    "duration_days": "Duration in days",
    "tropical_days": "Tropical Days",
    "max_temp_c": "Max Temperature",
}

COLD_WAVE_LABELS = {
    "station": "station",
    "block": "block",
    "from_date": "From Date",
    "to_date": "To Date incl",
    "duration_days": "Duration in days",
    "high_frost_days": "High Frost Days",
    "max_temp_c": "Max Temperature",
    "min_temp_c": "Min Temperature",
}

#: Labels of the waves of any rule, heat and cold alike.
RULE_WAVE_LABELS = {
    "rule_id": "rule_id",
    "rule": "Rule",
    "station": "station",
    "block": "block",
    "from_date": "From Date",
    "to_date": "To Date incl",
    "duration_days": "Duration in days",
    "severe_days": "Severe Days",
    "max_temp_c": "Max Temperature",
    "min_temp_c": "Min Temperature",
}
