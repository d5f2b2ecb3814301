"""Fill-in-the-middle examples against a version that works on Python strings, on texts
made up for the test."""

from __future__ import annotations

import hashlib
import re

import pytest

from climate_spells.llm.fill_in_middle import fill_in_middle, fill_in_middle_digests, original_text

TEXTS = [
    None, "", "\n", "one line", "a\nb\nc\n", "é\n\nlast €", "\n\n\n", "𝄞𝄞\r\nx y\n", "holds <S> itself\nand more",
    "<P", "a<\n<\nP>\n", "no feed " * 9000, "naïve\n" * 5000, "<P\n<S\n", "same\ntext\n", "same\ntext\n",
]
SCHEMA = "doc_id long, text string, form int, n string"


def _expected(doc_id: int | None, text: str | None, unit: str) -> tuple:
    text = text or ""
    units = list(text) if unit == "characters" else re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return text, n, "plain", None, None
    one, two = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
    if h[3] % 100 < 50:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", n, "spm", len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", n, "psm", len(prefix), len(middle)


@pytest.mark.parametrize("unit", ["lines", "characters"])
def test_examples_equal_those_made_from_strings(spark, unit):
    rows = [(i + 40 * k, text) for k in range(6) for i, text in enumerate(TEXTS)] + [(None, "no id\nbut text"), (3, "a\n"), (3, "a\n")]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA).repartition(3)
    found = fill_in_middle(docs, unit).select("doc_id", "text", "n", "form", "prefix_chars", "middle_chars", original_text().alias("back"))
    expected = [(i, *_expected(i, text, unit), text or "") for i, text in rows]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_shares_of_forms_and_other_columns(spark):
    docs = spark.range(2000).selectExpr("id doc_id", "'a b c d' text", "id % 7 other")
    found = fill_in_middle(docs, "characters", percent=50, suffix_first=20)
    assert found.columns == ["doc_id", "text", "other", "n", "form", "prefix_chars", "middle_chars"]
    count = {r.form: r["count"] for r in found.groupBy("form").count().collect()}
    assert 900 < count["plain"] < 1100 and 150 < count["spm"] < 250
    assert fill_in_middle(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle(docs, "words")


def test_digests_of_examples_and_rebuilt_texts(spark, tmp_path):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in fill_in_middle_digests(spark, str(tmp_path)).collect():
        example, *sizes = _expected(row.doc_id, TEXTS[row.doc_id], "lines")
        assert tuple(row) == (row.doc_id, *sizes, sha(example), sha(TEXTS[row.doc_id] or ""))
