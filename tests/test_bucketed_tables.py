"""Bucketed tables whose buckets are replaced again and again."""

from __future__ import annotations

from pyspark.sql import functions as F

from climate_spells.sources import tables


def _rows(spark, bucket: int, value: int):
    return spark.createDataFrame([(bucket, value, bucket)], "station long, value long, bucket int")


def _read(spark, path: str) -> dict[int, int]:
    schema = spark.createDataFrame([], "station long, value long").schema
    return {r.station: r.value for r in tables.read_bucketed(spark, path, schema).collect()}


def test_reads_ask_storage_as_often_after_many_merges(spark, scratch, monkeypatch):
    calls, ask = [], tables._fs_and_path
    monkeypatch.setattr(tables, "_fs_and_path", lambda *a: calls.append(a) or ask(*a))
    path, expected, counts = f"{scratch}/t", {}, []
    for i in range(14):
        bucket = 3 if i == 0 else i % 2  # bucket 2 never has rows, and 3 only at first
        tables.replace_buckets(_rows(spark, bucket, i), path, 4)
        expected[bucket] = i
        calls.clear()
        assert _read(spark, path) == expected
        counts.append(len(calls))
    assert counts[-1] == counts[1]


def test_a_version_without_its_list_is_read_with_those_before(spark, scratch):
    path = f"{scratch}/t"
    tables.replace_buckets(_rows(spark, 1, 1).union(_rows(spark, 2, 1)), path, 4)
    # As left by a job that stopped after its buckets were complete, and by one that stopped before.
    _rows(spark, 2, 5).write.partitionBy("bucket").parquet(f"{path}/buckets=4/version=2")
    _rows(spark, 1, 9).where(F.lit(False)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/buckets=4/version=3")
    assert _read(spark, path) == {1: 1, 2: 5}
    tables.replace_buckets(_rows(spark, 0, 7), path, 4)
    assert _read(spark, path) == {0: 7, 1: 1, 2: 5}
