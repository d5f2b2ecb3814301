"""Later rounds of line deduplication only take lines of runs that are still undecided."""

from __future__ import annotations

from climate_spells.llm import line_dedup


def test_long_lines_are_decided_in_the_first_round(spark, monkeypatch):
    long_lines = "\n".join(f"A line made up for the test, with enough characters: {k}" for k in range(50))
    short_lines = "\n".join(f"short {k}" for k in range(9))
    docs = spark.createDataFrame([(k, text) for k, text in enumerate([long_lines, short_lines] * 3)], "doc_id long, text string")
    ranked, rank = [], line_dedup._rank

    def counted(session, rows):
        ranked.append(rows.count())
        return rank(session, rows)

    monkeypatch.setattr(line_dedup, "_rank", counted)
    removed = {r.doc_id: r.n_removed for r in line_dedup.dedup_lines(spark, docs).collect()}
    assert removed == {0: 0, 1: 0, 2: 50, 3: 9, 4: 50, 5: 9}
    assert ranked[0] == 3 * 59 and len(ranked) > 1 and max(ranked[1:]) <= 3 * 9
