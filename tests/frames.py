"""Comparing Spark results with expected rows as multisets, doubles within tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("daily_obs", "stations", "wave_rules", "export_files")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]]) -> None:
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols, f"columns differ: {a_cols} vs {e_cols}"
    a, e = normalise(a_rows), normalise(e_rows)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"first differing row: {x} vs {y}"
