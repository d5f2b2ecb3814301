"""Packing documents into training sequences of fixed length with little padding.

A document longer than a sequence is cut into full sequences and a rest. The histogram of
piece lengths over the whole corpus, in classes of a few tokens, is a cutting-stock
problem; its patterns say how many pieces of each class share a sequence. The pieces of a
class are ranked, and its ranks are dealt out to the patterns' places in order. Only the
histogram reaches the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climate_spells.llm import cutting_stock, tokens
from climate_spells.llm.ranks import group_starts
from climate_spells.plans.workspace import materialize

SEQUENCE_TOKENS = 2048
CLASS_TOKENS = 16
END_ID = 1

_BATCH_IDS = 1 << 20  # ids that a task gathers before it hands them on
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, kind int, task int, rank long"


def _batch(rows: list[tuple], keep_ids: bool) -> pa.RecordBatch:
    kinds = [pa.int64()] * 5 + [pa.int32()] * 2 + [pa.int64()] + [pa.list_(pa.int32())] * keep_ids
    names = [x.split()[0] for x in _PIECES.split(", ")] + ["ids"] * keep_ids
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, width: int, keep_ids: bool) -> DataFrame:
    """The pieces of every document, each with its length class and its rank in the task's
    share of that class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(-(-capacity // width) + 1, np.int64)
        for batch in batches:
            doc_ids, rows, held = batch.column(0).to_pylist(), [], 0
            for row, ids in tokens.encode_column(batch.column(1), tokenizer, end_id):
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity].astype("<u4")
                    kind = -(-len(piece) // width)
                    found = (doc_ids[row], start, len(piece), zlib.crc32(piece), len(ids), kind, task, int(seen[kind]))
                    rows.append((*found, piece.view(np.int32)) if keep_ids else found)
                    seen[kind] += 1
                    held += len(piece)
                    if held >= _BATCH_IDS:
                        yield _batch(rows, keep_ids)
                        rows, held = [], 0
            yield _batch(rows, keep_ids)

    return docs.mapInArrow(run, _PIECES + ", ids array<int>" * keep_ids)


def assign(pieces: DataFrame, plan: list[tuple[np.ndarray, int]], kinds: np.ndarray) -> DataFrame:
    """Give each piece its sequence and its place there, by its class and corpus-wide rank."""
    firsts = np.cumsum([0] + [times for _, times in plan])
    deals: dict[int, tuple[np.ndarray, ...]] = {}
    for k, kind in enumerate(kinds.tolist()):
        used = [p for p, (pattern, _) in enumerate(plan) if pattern[k]]
        each = np.array([plan[p][0][k] for p in used], np.int64)
        times = np.array([plan[p][1] for p in used], np.int64)
        deals[kind] = (np.cumsum(each * times) - each * times, each, firsts[used])

    def deal(kinds: pa.Array, ranks: pa.Array) -> pa.Array:
        kind, rank = (x.to_numpy(zero_copy_only=False) for x in (kinds, ranks))
        sequence = np.zeros(len(rank), np.int64)
        for one in np.unique(kind).tolist():
            starts, each, first = deals[one]
            own = np.flatnonzero(kind == one)
            at = np.searchsorted(starts, rank[own], "right") - 1
            sequence[own] = first[at] + (rank[own] - starts[at]) // each[at]
        return pa.array(sequence)

    # Only the two numbers go to Python; the ids of the pieces stay where they are.
    return pieces.withColumn("sequence_id", F.arrow_udf(deal, "long")("kind", "rank"))


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    width: int = CLASS_TOKENS,
    end_id: int = END_ID,
    keep_ids: bool = True,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text): one row for each piece, with its sequence and offset.

    A null or empty text is a document of the end id alone. Repeated documents and
    documents that share an id are packed once each. Other columns are ignored, and an
    empty table gives no pieces. ``width`` is the number of tokens that a length class
    spans, and so bounds the padding that rounding costs a piece. ``keep_ids`` adds the ids
    of every piece.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = materialize(spark, cut_documents(docs, tokenizer, end_id, capacity, width, keep_ids), "packing")
    histogram = pieces.groupBy("kind").count().orderBy("kind").collect()  # capacity / width rows at most
    kinds = np.array([r.kind for r in histogram], np.int64)
    demand = np.array([r["count"] for r in histogram], np.int64)
    plan = cutting_stock.solve(kinds, demand, capacity // width)
    starts = group_starts(pieces, "task", "kind", F.lit(1), "earlier")
    ranked = pieces.join(starts, ["task", "kind"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    placed = assign(ranked.drop("task", "earlier"), plan, kinds)
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "kind", "rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return placed.select(*columns, *([F.col("ids").cast("array<long>")] if keep_ids else []))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; the pieces without their ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(spark, docs, tokens.tokenizer_path(), keep_ids=False)
