"""Near-duplicate search among vectors against all cosines, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from climate_spells.llm import embedding_duplicates
from climate_spells.llm.embedding_duplicates import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string, copies int"


def _vectors(seed: int, count: int, size: int = 24) -> list[tuple]:
    """Clusters of near copies, chains of them, exact copies, and scattered vectors."""
    rng = np.random.default_rng(seed)
    unit = lambda v: v / np.linalg.norm(v)
    rows, last = [], unit(rng.normal(size=size))
    for i in range(count):
        kind = rng.integers(4)
        if kind == 0:
            last = unit(rng.normal(size=size))
        elif kind == 1:
            last = unit(last + unit(rng.normal(size=size)) * rng.uniform(0.05, 0.3))
        elif kind == 2:
            last = last * 3
        rows.append((i * 3 % count if count % 3 else i, np.float32(last).tolist(), int(i % 500 > 300)))
    return rows


def _expected(rows: list[tuple], threshold: float = 0.98) -> dict[int, tuple]:
    def usable(v, label):
        return label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)

    good = [r for r in rows if usable(r[1], r[2])]
    near = {r[0]: set() for r in rows}
    for a in good:
        for b in good:
            if a[0] < b[0] and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1], float), np.array(b[1], float)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold:
                    near[a[0]].add(b[0])
                    near[b[0]].add(a[0])
    found = {}
    for node in sorted(near):
        if node in found:
            continue
        todo = [node]
        while todo:
            here = todo.pop()
            if here not in found:
                found[here] = node
                todo.extend(near[here])
    return {i: (len(near[i]), found[i], found[i] == i) for i in near}


def _found(frame) -> dict[int, tuple]:
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in frame.collect()}


@pytest.mark.parametrize("block", [embedding_duplicates.BLOCK, 20])
def test_all_links_in_one_cell_and_odd_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
    rows = _vectors(1, 200)
    some = rows[0][1]
    rows += [(i + 1000, v, label) for i, (v, label) in enumerate([
        (None, 0), ([], 0), ([0.0] * 24, 0), ([float("nan")] * 24, 0), ([float("inf"), *some[1:]], 0), ([None, *some[1:]], 0),
        (some, None), (some, 0), (some, 0), (some[:20], 0), (some[:20], 0), ([1e-30 * x for x in some], 0), ([1.0], 1),
    ])]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    assert _found(near_duplicate_vectors(spark, docs)) == _expected(rows)


def test_rows_without_an_id_and_empty_tables(spark):
    rows = [(None, [1.0, 0.0], 1, "", 0), (None, [1.0, 0.0], 1, "", 0), (4, [1.0, 0.0], 1, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(str, map(tuple, near_duplicate_vectors(spark, docs).collect()))) == sorted(
        map(str, [(None, 0, None, True), (None, 0, None, True), (4, 0, 4, True)])
    )
    assert near_duplicate_vectors(spark, docs.limit(0)).count() == 0
    assert near_duplicate_vectors(spark, docs.where("vec_id is null")).count() == 2


def test_recall_over_many_cells(spark):
    rows = _vectors(2, 1600)
    found = _found(near_duplicate_vectors(spark, spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA), per_cell=10))
    expected = _expected(rows)
    links = sum(n for n, *_ in expected.values())
    assert all(found[i][0] <= expected[i][0] for i in expected)
    assert links > 1500 and sum(n for n, *_ in found.values()) >= 0.98 * links
