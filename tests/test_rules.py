"""Rule validation, and rule tables of any size."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from climate_spells.functions.temperature import compare
from climate_spells.operators.waves import WaveRule, find_waves, rule_wave_days, rules_from_table, waves_for_rules


def test_unknown_columns_and_operators_are_refused():
    with pytest.raises(ValueError):
        WaveRule("x", "mean_temp_c", ">=", 1.0, "max_temp_c", ">=", 2.0, 1, 1)
    with pytest.raises(ValueError):
        WaveRule("x", "max_temp_c", "=", 1.0, "max_temp_c", ">=", 2.0, 1, 1)
    with pytest.raises(ValueError):
        compare("max_temp_c", "!=", 1.0)


def test_rule_table_is_read_in_id_order(spark, data_root):
    rules = rules_from_table(spark.read.parquet(f"{data_root}/sf0.001/wave_rules.parquet"))
    assert list(rules) == sorted(rules)
    assert rules[1].name == "heat" and rules[2].name == "cold"


def _rules(spark, count):
    # Made-up rules: the threshold of a hot day rises with the rule number.
    return spark.range(count).select(
        F.col("id").alias("rule_id"),
        F.lit("r").alias("name"),
        F.lit("max_temp_c").alias("day_column"),
        F.lit(">=").alias("day_op"),
        (F.col("id") / 10).alias("day_threshold"),
        F.lit("max_temp_c").alias("severe_column"),
        F.lit(">=").alias("severe_op"),
        F.lit(3.0).alias("severe_threshold"),
        F.lit(2).alias("min_days"),
        F.lit(1).alias("min_severe_days"),
    )


def _series(spark, highs):
    start = dt.date(2020, 1, 1)
    rows = [(1, start + dt.timedelta(days=i), high, 0.0) for i, high in enumerate(highs)]
    return spark.createDataFrame(rows, "station long, date date, max_temp_c double, min_temp_c double")


def test_many_rules_give_what_each_gives_alone(spark):
    series = _series(spark, [1.0, 4.0, 5.0, 2.0, None, 6.0, 7.0, 3.0])
    rules = _rules(spark, 70)
    found = {(r.rule_id, r.from_date, r.to_date, r.duration_days, r.severe_days) for r in waves_for_rules(series, rules).collect()}
    for rule_id, rule in rules_from_table(rules).items():
        if rule_id % 9 == 0:
            alone = {(rule_id, r.from_date, r.to_date, r.duration_days, r.severe_days) for r in find_waves(series, rule).collect()}
            assert {r for r in found if r[0] == rule_id} == alone


def test_an_empty_rule_table_gives_typed_empty_results(spark):
    series, none = _series(spark, [30.0] * 6), _rules(spark, 0)
    assert waves_for_rules(series, none).collect() == []
    assert dict(waves_for_rules(series, none).dtypes)["rule_id"] == "bigint"
    assert rule_wave_days(series, none).collect() == []


def test_rule_days_are_the_series_days_from_start_to_end(spark):
    day = dt.date(2020, 1, 1)
    series = _series(spark, [1.0, 4.0, None, 5.0, 1.0]).where("date != '2020-01-05'")
    found = [tuple(r) for r in rule_wave_days(series, _rules(spark, 31).where("rule_id = 30")).orderBy("date").collect()]
    assert found == [(30, 1, day + dt.timedelta(days=i), day + dt.timedelta(days=1)) for i in (1, 2, 3)]
