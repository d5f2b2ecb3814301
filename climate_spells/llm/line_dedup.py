"""Line deduplication: keep the first copy of every repeated run of lines.

The lines of all documents form one sequence of line ids. Prefix doubling sorts its
suffixes: the order of the suffixes by their first ``2 h`` lines follows from the order by
``h`` lines at two places, one sorted table of distinct pairs for each step. Suffixes of
equal rank are an interval of the suffix array with a common prefix of that many lines. The
smallest position in an interval is the original; the others start later copies. Only
lines that occur more than once take part.

A repeated run of any length is the union of short ones: the shortest run with enough
characters from its first line, and the shortest up to each line that has enough before it
in the run. So doubling stops at the depth that decides those, and rounds don't grow with
the length of copied documents. Each round keeps only the lines of such runs that are
longer than its depth: among lines of usual length there are hardly any.

Every row has a key of its own, so rows that share an id, or have none, are
documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spells.llm import words
from climate_spells.llm.row_keys import with_row_keys
from climate_spells.plans.workspace import materialize

MIN_CHARACTERS = 40

_BLANK = " \t\n\v\f\r"
_LINE_FEED = 10
_LAST = (1 << 63) - 1  # documents without an id come last
_PLACE = ("doc_id", "row", "line")


def _number_lines(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Each line with text: its number, its content's hash and length, and how many lines a
    run from there needs to have ``least`` characters (0: the text ends before). With up to
    ``most`` lines, the run has fewer without its first line. ``reach`` is the greatest power of
    two below the length of such a run around the line (0: none)."""
    for batch in batches:
        for piece in words.text_slices(batch.column(1)):
            data = piece.data
            starts, ends = words.runs(data != _LINE_FEED, piece.offsets)
            filled = np.concatenate([[0], np.cumsum(~words.WHITE_SPACE[data])])
            starts, ends = (x[filled[ends] > filled[starts]] for x in (starts, ends))
            first = np.searchsorted(starts, piece.offsets)
            text = np.repeat(np.arange(piece.rows), np.diff(first))
            letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            size = letters[ends] - letters[starts]
            total = np.concatenate([[0], np.cumsum(size)])
            at = np.arange(len(starts))
            stop = np.searchsorted(total, total[:-1] + least)
            need = np.where(stop <= first[text + 1], stop - at, 0)
            end = np.minimum(np.searchsorted(total, total[1:] + least) - 1, first[text + 1])
            most = np.where(need > 0, np.maximum(end - at, need), 0)
            reach, depth = np.zeros(len(at), np.int64), 1
            while len(long := np.flatnonzero(most > depth)):
                opened = np.bincount(long, minlength=len(at) + 1) - np.bincount(long + most[long], minlength=len(at) + 1)
                reach[np.cumsum(opened)[:-1] > 0] = depth
                depth *= 2
            doc_id, row = (batch.column(k).slice(piece.first_row, piece.rows).take(pa.array(text)) for k in (0, 2))
            columns = [doc_id, row, at - first[text], words.hash_spans(data, starts, ends).view(np.int64), size, need, most, reach]
            yield pa.record_batch([pa.array(c) for c in columns], ["doc_id", "row", "line", "a", "b", "need", "most", "reach"])


def _rank(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Replace the pair (a, b) of each row by its place in the order of all pairs, with the
    first position that has it. Rows whose pair occurs once are gone."""
    pairs = rows.groupBy("a", "b").agg(F.count("*").alias("n"), F.min(F.struct(*_PLACE)).alias("original"))
    order = pairs.where("n > 1").orderBy("a", "b").select("a", "b", F.monotonically_increasing_id().alias("rank"), "original")
    ranked = rows.join(materialize(spark, order, "line-dedup"), ["a", "b"]).drop("a", "b")
    return materialize(spark, ranked, "line-dedup")


def _ahead(rows: DataFrame, ranked: DataFrame, lines: str) -> DataFrame:
    """Rows paired with the rank that stands ``lines`` further on in the same document."""
    there = ranked.select("doc_id", "row", F.col("line").alias("line_there"), F.col("rank").alias("b"))
    here = rows.withColumn("line_there", F.expr(f"line + {lines}")).drop("original")
    return here.join(there, ["doc_id", "row", "line_there"]).drop("line_there").withColumnRenamed("rank", "a")


def repeated_runs(spark: SparkSession, docs: DataFrame, least: int = MIN_CHARACTERS) -> DataFrame:
    """(row, line, lines): the later copies of runs with ``least`` characters, by the
    shortest run from each line and the shortest up to each line. Together they cover every
    longer repeated run to its last line. ``docs`` has doc_id, text and row, a key for each row."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))
    texts = docs.select(doc_id.alias("doc_id"), F.col("text").cast("string"), "row")
    schema = "doc_id long, row long, line long, a long, b long, need long, most long, reach long"
    numbered = materialize(spark, texts.mapInArrow(lambda x: _number_lines(x, least), schema), "line-dedup")
    later = F.struct(*_PLACE) > F.col("original")
    ranked, depth = _rank(spark, numbered), 1
    found = ranked.where("need = 1").where(later).select("row", "line", F.col("need").alias("lines"))
    while True:
        deepest = ranked.agg(F.max("most")).first()[0] or 0
        if deepest <= depth:
            return found
        ranked = ranked.where(f"reach >= {depth}")
        # A run of depth to 2 * depth lines is two overlapping prefixes of known rank.
        lengths = F.expr(f"explode(sequence(greatest(need, {depth + 1}), least(most, {2 * depth})))")
        short = ranked.where(f"need between 1 and {2 * depth} and most > {depth}").withColumn("lines", lengths)
        names = _ahead(short, ranked, f"lines - {depth}").withColumn("b", F.struct("b", "lines"))
        runs = names.groupBy("a", "b").agg(F.count("*").alias("n"), F.min(F.struct(*_PLACE)).alias("original"))
        # Stored first, so that the join can split a run with very many copies.
        runs = materialize(spark, runs.where("n > 1").drop("n"), "line-dedup")
        copies = names.join(runs, ["a", "b"]).where(later).select("row", "line", "lines")
        found = found.union(copies)
        if deepest <= 2 * depth:
            return found
        ranked, depth = _rank(spark, _ahead(ranked.where(f"reach >= {2 * depth}"), ranked, str(depth))), 2 * depth


def _without(text: str, runs: list[dict]) -> tuple[str, int]:
    """The text without the lines of the runs, and the number of lines removed."""
    gone = {run["line"] + k for run in runs for k in range(run["lines"])}
    kept, number = [], 0
    for line in text.split("\n"):
        if line.strip(_BLANK):
            if number not in gone:
                kept.append(line)
            number += 1
        else:
            kept.append(line)
    return "\n".join(kept), len(gone)


def dedup_lines(spark: SparkSession, docs: DataFrame, least: int = MIN_CHARACTERS) -> DataFrame:
    """``docs`` with later copies of repeated line runs removed from text, and n_removed, the
    number of lines that went.

    A run is one or more lines in a row with ``least`` characters or more together; lines
    without text are skipped over and stay. A line goes if it lies in a run that also starts
    at an earlier place. Runs may overlap, so of equal short lines in a row only the first
    stays. "First" is by doc_id (missing ids last), then in a fixed order of the rows that share
    an id, then by place in the text. Rows that share an id are compared like any others. Null texts stay as they are.
    Other columns are kept; one that is named n_removed is replaced.
    """
    docs = docs.drop("n_removed", "_runs", "_row")
    keyed = with_row_keys(spark, docs, "_row")
    runs = repeated_runs(spark, keyed.select("doc_id", "text", F.col("_row").alias("row")), least)
    runs = runs.groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("line", "lines")).alias("_runs"))
    joined = keyed.join(runs, "_row", "left").select(*docs.columns, "_runs")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = names.index("text")
            texts, removed = batch.column(at).to_pylist(), np.zeros(batch.num_rows, np.int64)
            found = batch.column(len(names))
            for row in np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False)).tolist():
                texts[row], removed[row] = _without(texts[row], found[row].as_py())
            columns = [*batch.columns[: len(names)], pa.array(removed)]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.record_batch(columns, [*names, "n_removed"])

    schema = docs.withColumn("n_removed", F.lit(0).cast("long")).schema
    return joined.mapInArrow(run, schema)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with later copies of repeated line runs removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return dedup_lines(spark, docs.select("doc_id", "text"))
