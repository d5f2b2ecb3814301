"""Quality rules: drop documents whose text statistics are robust multivariate outliers.

Statistics are taken over every whole text. For each language and source, the
minimum-covariance-determinant estimate finds the centre and the scatter of the densest
three quarters of all its documents; documents far from the centre, measured by that
scatter, are rejected. The estimate is a few rounds of grouped sums over the small table
of statistics, so no group is gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spells.llm import words
from climate_spells.plans.workspace import materialize

REPEAT_WINDOW = 5
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: The statistics as the estimate sees them: mean word length, and symbols, repeated lines
#: and repeated words for every 100 words, on a log scale.
FEATURES = ["word_length", "symbols", "repeated_lines", "repeated_words"]
#: Spread below which differences in a feature mean nothing. Most documents have no symbol
#: and no repeated line, so their scatter alone would be zero.
LEAST_SPREAD = [0.12, 0.6, 0.6, 0.8]
CORE_SHARE = 0.75
#: For four normal features: what the scatter of the inner 75 % is multiplied by to estimate
#: that of all, and the squared distance that one document in 10,000 exceeds.
CORE_CORRECTION = 1.486
FAR = 23.51
STEPS = 4

_SYMBOLS = words.byte_class(b"#*$%&|<>")
_LINE_FEED = 10


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which are equal to an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    repeated[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return repeated, later


def _in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    return words.mix(hashes + text.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))


def slice_statistics(piece: words.Slice) -> np.ndarray:
    """One row of ``STATISTICS`` for every text of a slice."""
    data, offsets = piece.data, piece.offsets
    member = ~words.WHITE_SPACE[data]
    starts, ends = words.runs(member, offsets)
    first_word = np.searchsorted(starts, offsets)
    hashes = words.hash_spans(data, starts, ends)

    text = np.repeat(np.arange(piece.rows), np.diff(first_word))
    windows = words.hash_windows(hashes, REPEAT_WINDOW)
    inside = np.flatnonzero(text[: len(windows)] == text[len(text) - len(windows) :])
    repeated, _ = _repeats(_in_text(windows[inside], text[inside]))
    change = np.zeros(len(hashes) + 1, np.int64)
    change[inside[repeated]] += 1
    change[inside[repeated] + REPEAT_WINDOW] -= 1
    repeat_words = np.cumsum(change[:-1]) > 0

    line_starts, line_ends = words.runs(data != _LINE_FEED, offsets)
    word_count = np.searchsorted(starts, [line_starts, line_ends])
    filled = word_count[1] > word_count[0]
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    _, later = _repeats(_in_text(words.hash_spans(data, line_starts, line_ends), line_text))

    return np.stack(
        [
            np.diff(first_word),
            words.per_row(member & ((data & 0xC0) != 0x80), offsets),
            words.per_row(_SYMBOLS[data], offsets),
            np.bincount(line_text[later], minlength=piece.rows),
            words.per_row(repeat_words, first_word),
        ],
        axis=1,
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the statistics of every whole text; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [slice_statistics(piece) for piece in words.text_slices(batch.column(3))]
            rows = np.concatenate(found or [np.zeros((0, len(STATISTICS)), np.int64)])
            columns = [*(batch.column(k) for k in range(3)), *(pa.array(np.ascontiguousarray(c)) for c in rows.T)]
            yield pa.record_batch(columns, ["doc_id", "lang", "source", *STATISTICS])

    texts = docs.select(F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("lang", "source", "text")))
    return texts.mapInArrow(run, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in STATISTICS))


def _features() -> list[Column]:
    count = F.greatest("n_words", F.lit(1))
    per_100 = [F.log1p(F.lit(100.0) * F.col(c) / count) for c in STATISTICS[2:]]
    return [c.alias(n) for c, n in zip([F.log(F.greatest("word_chars", F.lit(1)) / count), *per_100], FEATURES)]


def _squared_distance() -> Column:
    """Squared Mahalanobis distance by the columns ``center`` and ``precision``."""
    gaps = [F.col(name) - F.col("center")[i] for i, name in enumerate(FEATURES)]
    size = len(FEATURES)
    terms = [gaps[i] * gaps[j] * F.col("precision")[i * size + j] for i in range(size) for j in range(size)]
    return sum(terms[1:], terms[0])


def _to_estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse scatter from the sums of each group's inner documents."""
    size = len(FEATURES)
    for batch in batches:
        rows = []
        for row in batch.itertuples(index=False):
            center = np.array(row.sums) / row.n
            scatter = np.array(row.products).reshape(size, size) / row.n - np.outer(center, center)
            scatter = CORE_CORRECTION * scatter + np.diag(np.square(LEAST_SPREAD))
            rows.append((row.lang, row.source, center.tolist(), np.linalg.inv(scatter).ravel().tolist()))
        yield pd.DataFrame(rows, columns=["lang", "source", "center", "precision"])


def _same_group(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add each group's estimate; null languages and sources are groups like any other."""
    estimates = estimates.withColumnsRenamed({"lang": "group_lang", "source": "group_source"})
    same = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    return rows.join(estimates, same, "left").drop("group_lang", "group_source")


def robust_estimates(spark: SparkSession, rows: DataFrame, steps: int = STEPS) -> DataFrame:
    """The minimum-covariance-determinant estimate of each (lang, source) over ``rows``.

    It starts from the medians and quartiles of each feature. Every step keeps the documents
    nearest to the last centre, up to the distance that ``CORE_SHARE`` of the group has, and
    takes their mean and scatter; a step never makes the determinant larger.
    """
    size = len(FEATURES)
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75], 1000) for c in FEATURES]
    start = rows.groupBy("lang", "source").agg(*(q.alias(f"q{i}") for i, q in enumerate(quartiles)))
    spreads = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + LEAST_SPREAD[i] ** 2 for i in range(size)]
    diagonal = [1 / spreads[i] if i == j else F.lit(0.0) for i in range(size) for j in range(size)]
    center = F.array(*(F.col(f"q{i}")[1] for i in range(size)))
    estimates = start.select("lang", "source", center.alias("center"), F.array(*diagonal).alias("precision"))
    for _ in range(steps):
        estimates = materialize(spark, estimates, "quality")
        measured = _same_group(rows, estimates).withColumn("distance", _squared_distance())
        reach = measured.groupBy("lang", "source").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("reach"))
        reach = estimates.join(reach.withColumnsRenamed({"lang": "l", "source": "s"}), F.expr("lang <=> l and source <=> s"))
        inner = _same_group(rows, materialize(spark, reach.drop("l", "s"), "quality")).where(_squared_distance() <= F.col("reach"))
        products = [F.sum(F.col(a) * F.col(b)) for a in FEATURES for b in FEATURES]
        sums = inner.groupBy("lang", "source").agg(
            F.count("*").alias("n"), F.array(*(F.sum(c) for c in FEATURES)).alias("sums"), F.array(*products).alias("products")
        )
        estimates = sums.mapInPandas(_to_estimates, estimates.schema)
    return materialize(spark, estimates, "quality")


def quality_verdicts(spark: SparkSession, docs: DataFrame, steps: int = STEPS, far: float = FAR) -> DataFrame:
    """The statistics of every document and whether it is kept.

    ``base_failed`` marks texts of fewer than 10 words and texts of which over a fifth lies
    in repeated five-word windows. The others are kept unless they are outliers in their
    language and source. Null texts fail; null languages and sources form groups; repeated
    rows count each; a group of one document keeps it. Columns other than doc_id, text, lang
    and source are ignored.
    """
    found = materialize(spark, text_statistics(docs), "quality")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    found = found.withColumn("base_failed", failed)
    judged = found.select("*", *_features())
    estimates = robust_estimates(spark, judged.where("not base_failed"), steps)
    distance = _same_group(judged, estimates).withColumn("distance", _squared_distance())
    kept = ~F.col("base_failed") & (F.col("distance") <= far)
    return distance.select("doc_id", *STATISTICS, "base_failed", F.coalesce(kept, F.lit(False)).alias("kept"), "distance")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts over all documents."""
    return quality_verdicts(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
