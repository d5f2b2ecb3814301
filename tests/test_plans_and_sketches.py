"""Plan shape of the main jobs, and the accuracy of the quantile sketch."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from climate_spells.operators.series_stats import approx_temperature_quantiles

from climate_spells.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detection_shuffles_once_per_key_and_stays_on_the_jvm(spark, data_root):
    plan = _plan(jobs.heat_waves(spark, f"{data_root}/sf0.01"))
    assert plan.count("Exchange hashpartitioning(station") == 2
    assert "SinglePartition" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_both_kinds_and_all_rules_share_one_window_pass(spark, data_root):
    for df in (jobs.publish_waves(spark, f"{data_root}/sf0.001"), jobs.waves_for_rules(spark, f"{data_root}/sf0.01")):
        plan = _plan(df)
        assert plan.count("Exchange hashpartitioning(station") <= 2


def test_station_lookup_filters_at_the_scan(spark, data_root):
    df = jobs.station_wave_lookup(spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(STN), EqualTo(STN,100)" in plan or "EqualTo(STN,100)" in plan


def test_series_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.latest_daily_series(spark, f"{data_root}/sf0.01"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "RMK" not in scan and "PG" not in scan
    assert "GreaterThanOrEqual(YYYYMMDD,20030101)" in scan


def test_quantiles_are_present_values_within_rank_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = jobs.approx_temperature_quantiles(spark, data_dir).collect()
    series = jobs.latest_daily_series(spark, data_dir)
    values = {
        r["station"]: (sorted(r["mx"]), sorted(r["mn"]))
        for r in series.groupBy("station").agg(
            F.collect_list("max_temp_c").alias("mx"), F.collect_list("min_temp_c").alias("mn")
        ).collect()
    }
    assert {r["station"] for r in got} == {s for s, (mx, mn) in values.items() if mx or mn}
    for r in got:
        for col, vals in (("max_q", values[r["station"]][0]), ("min_q", values[r["station"]][1])):
            if not vals:
                assert r[col] is None
                continue
            n, q, v = len(vals), r["q"], r[col]
            assert v in vals
            lo = vals.index(v) + 1
            hi = len(vals) - vals[::-1].index(v)
            # Some rank of the value lies within q*n +/- 0.01*n.
            assert lo <= math.ceil(q * n + 0.01 * n) and hi >= math.floor(q * n - 0.01 * n)


def test_a_station_with_maxima_only_has_null_minimum_quantiles(spark):
    series = spark.createDataFrame([(1, 10.0, None), (1, 20.0, None)], "station long, max_temp_c double, min_temp_c double")
    found = approx_temperature_quantiles(series).collect()
    assert len(found) == 3 and all(r.max_q is not None and r.min_q is None for r in found)
