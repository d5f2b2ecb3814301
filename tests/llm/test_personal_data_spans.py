"""Places of personal data against Python's patterns, on numbers and addresses made up for
the test, and on one very long text of them."""

from __future__ import annotations

import re

import numpy as np

from climate_spells.llm.personal_data import find_personal_data, find_spans

DIGITS = re.compile("[0-9]")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return 13 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: _luhn("".join(DIGITS.findall(m)))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(DIGITS.findall(m)) <= 15),
}


def _expected(text: str | None) -> dict[str, list[tuple[int, int]]]:
    return {k: [m.span() for m in re.finditer(p, text or "") if check(m[0])] for k, (p, check) in KINDS.items()}


def test_places_of_all_base_kinds(spark):
    rng = np.random.default_rng(4)
    parts = ["a.b@c.de", "x@y", "10.0.0.1", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+31 (20) 123-4567", "+1", "é𝄞", " ", "\n", ".7", "@", "k9", "-"]
    texts = [None, "", *("".join(rng.choice(parts, rng.integers(1, 300))) for _ in range(150))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_personal_data(spark, docs).collect():
        found = {k: [tuple(s) for s in row[k]] for k in KINDS}
        assert found == _expected(texts[row.doc_id])
        base = [s for spans in found.values() for s in spans]
        assert not any(s <= start and end <= e for start, end in row.secret for s, e in base)


def test_a_very_long_text(spark, tmp_path):
    numbers = " ".join(f"n{i} 10.0.{i % 256}.7" for i in range(50_000))
    spark.createDataFrame([(1, numbers)], "doc_id long, text string").write.parquet(str(tmp_path / "long"))
    (row,) = find_spans(spark.read.parquet(str(tmp_path / "long"))).selectExpr("size(ip) n", "ip[49999] last", "size(candidates) free").collect()
    assert (row.n, row.last.end, row.free) == (50_000, len(numbers), 50_000)
