"""Exact substring deduplication: remove every byte that a repeated long string covers.

A window of 200 bytes is anchored at the least hashed of its 64-byte strings, so equal
windows have equal anchors at equal places. Windows in a row that share an anchor form one
context, and only contexts whose anchor occurs again can hold a repeat. The contexts of an
anchor, one of each set of equal ones, are merged as Burrows-Wheeler transforms are: their first
interleave is one shard after another, and each round distributes the rows by the next
symbol beside the part already compared, keeping the order within a symbol. Rows that no
round separates share that prefix. A window is repeated where the interval of its left
part and that of its right part hold another row in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spells.llm import words
from climate_spells.plans.workspace import materialize

LENGTH = 200
ANCHOR_BYTES = 64

_CONTEXTS = 50_000
_PLACES = LENGTH - ANCHOR_BYTES + 1
_FOUND = "doc long, print long, start long, windows int, anchor long, lead int, content long"
_COMPARED = "content long, anchor long, lead int, windows int, copied boolean, bytes binary"


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def contexts(piece: words.Slice) -> tuple[np.ndarray, ...]:
    """First and last window start, place and hash of the anchor of every context of a slice."""
    n = len(piece.data)
    none = np.zeros(0, np.int64)
    if n < LENGTH:
        return none, none, none, np.zeros(0, np.uint64)
    at = np.arange(n - ANCHOR_BYTES + 1)
    hashes = words.hash_spans(piece.data, at, at + ANCHOR_BYTES)
    least, place, span = hashes, at, 1
    while span < _PLACES:  # the least hash of ever wider ranges; the first of equal ones
        step = min(span, _PLACES - span)
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least = np.where(later, least[step:], least[:-step])
        span += step
    sizes = np.diff(piece.offsets)
    whole = np.repeat(piece.offsets[1:], sizes)[: len(place)] - np.arange(len(place)) >= LENGTH
    opens = whole.copy()
    opens[1:] &= ~whole[:-1] | (place[1:] != place[:-1])
    closes = whole.copy()
    closes[:-1] &= ~whole[1:] | (place[1:] != place[:-1])
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    return first, last, place[first], hashes[place[first]]


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the contexts are, with a hash of what each holds."""
    for batch in batches:
        for piece in words.text_slices(batch.column(1)):
            first, last, place, anchor = contexts(piece)
            ends = last + LENGTH
            text = np.searchsorted(piece.offsets, first, "right") - 1
            content = words.mix(words.hash_spans(piece.data, first, ends) + (place - first).astype(np.uint64))
            columns = [
                *(batch.column(k).slice(piece.first_row, piece.rows).take(pa.array(text)) for k in (2, 3)),
                pa.array(first - piece.offsets[text]),
                pa.array((last - first + 1).astype(np.int32)),
                pa.array(anchor.view(np.int64)),
                pa.array((place - first).astype(np.int32)),
                pa.array(content.view(np.int64)),
            ]
            yield pa.record_batch(columns, _names(_FOUND))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the contexts picked from each text."""
    for batch in batches:
        picks = batch.column(1).flatten()
        start, windows = (picks.field(name).to_numpy() for name in ("start", "windows"))
        found, k = [], 0
        for text, count in zip(batch.column(0), batch.column(1).value_lengths().to_pylist()):
            data = text.as_py().encode()
            found += [data[s : s + w + LENGTH - 1] for s, w in zip(start[k : k + count].tolist(), windows[k : k + count].tolist())]
            k += count
        names = _names(_COMPARED)
        yield pa.record_batch([*(picks.field(name) for name in names[:-1]), pa.array(found, pa.binary())], names)


class _Interleave:
    """The merged order of rows by the symbols compared so far, and the interval of each row."""

    def __init__(self, anchor: np.ndarray):
        self.order = np.argsort(anchor, kind="stable")
        self.intervals = np.cumsum(np.diff(anchor[self.order], prepend=anchor[self.order][:1]) != 0)

    def refine(self, symbols: np.ndarray) -> None:
        column = symbols[self.order]
        turn = np.argsort(column, kind="stable")
        self.order, column, intervals = self.order[turn], column[turn], self.intervals[turn]
        apart = np.zeros(len(column), np.int64)
        apart[1:] = (column[1:] != column[:-1]) | (intervals[1:] != intervals[:-1])
        self.intervals = np.cumsum(apart)

    def of_rows(self) -> np.ndarray:
        out = np.empty(len(self.order), np.int64)
        out[self.order] = self.intervals
        return out


def repeated_windows(anchor: np.ndarray, lead: np.ndarray, count: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """For each context, which of its windows another context also has (rows by windows)."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    middle = np.cumsum(sizes) - sizes + lead

    def column(step: int) -> np.ndarray:
        inside = (lead + step >= 0) & (lead + step < sizes)
        return np.where(inside, data[np.clip(middle + step, 0, len(data) - 1)], 0).astype(np.uint8)

    right, rights = _Interleave(anchor), []
    for step in range(ANCHOR_BYTES, LENGTH + 1):
        rights.append(right.of_rows())
        right.refine(column(step))
    left = _Interleave(anchor)
    flags = np.zeros((len(texts), _PLACES), bool)
    for back in range(_PLACES):
        own = np.flatnonzero((back <= lead) & (back > lead - count))
        both = left.of_rows()[own] * len(texts) + rights[LENGTH - back - ANCHOR_BYTES][own]
        order = np.argsort(both)
        same = np.zeros(len(own) + 1, bool)
        same[1:-1] = both[order][1:] == both[order][:-1]
        twice = own[order[same[1:] | same[:-1]]]
        flags[twice, lead[twice] - back] = True
        left.refine(column(-back - 1))
    return flags


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the contexts of each anchor; rows come in the order of anchor and content."""

    def compared(rows: pa.Table) -> pa.RecordBatch:
        content, anchor, lead, count = (rows.column(k).to_numpy() for k in range(4))
        flags = repeated_windows(anchor, lead, count, rows.column(5).to_pylist())
        some = np.flatnonzero(flags.any(axis=1) & ~rows.column(4).to_numpy(zero_copy_only=False))
        masks = [np.packbits(flags[r]).tobytes() for r in some.tolist()]
        return pa.record_batch([pa.array(content[some]), pa.array(masks, pa.binary())], ["content", "mask"])

    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        content = batch.column(0).to_numpy()
        if not len(content):
            continue
        fresh = np.append(content[0] != last, content[1:] != content[:-1])  # a repeated row is read once
        last = content[-1]
        waiting.append(batch.filter(pa.array(fresh)))
        if sum(x.num_rows for x in waiting) >= _CONTEXTS:
            rows = pa.Table.from_batches(waiting)
            anchor = rows.column(1).to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
            if cut:
                yield compared(rows.slice(0, cut))
            waiting = rows.slice(cut).to_batches()
    if waiting:
        yield compared(pa.Table.from_batches(waiting))


def _cut(text: str | None, runs: list[dict] | None) -> tuple[bytes, int, int]:
    """The remaining bytes, how many bytes went and in how many stretches."""
    data = (text or "").encode()
    if not runs:
        return data, 0, 0
    change = np.zeros(len(data) + 1, np.int64)
    for run in runs:
        flags = np.ones(run["windows"], bool) if run["mask"] is None else np.unpackbits(np.frombuffer(run["mask"], np.uint8))
        starts = run["start"] + np.flatnonzero(flags)
        starts = starts[starts + LENGTH <= len(data)]
        change[starts] += 1
        change[starts + LENGTH] -= 1
    gone = np.cumsum(change[:-1]) > 0
    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), spans


def dedup_substrings(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """For every document: doc_id, n_bytes, n_removed, n_spans and kept, the remaining bytes.

    A byte goes if it lies in a string of 200 bytes that also starts elsewhere, in the same
    document or another; all copies go, and strings are judged on the texts as given. Texts
    are UTF-8 bytes, so what is left may end inside a character. Null texts are empty, and
    shorter texts stay whole. Ids may be null or occur twice; repeated rows are copies of
    each other. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Two numbers that tell documents apart even where ids are null or occur twice.
    docs = docs.select("*", F.coalesce("doc_id", F.xxhash64("text")).alias("doc"), F.xxhash64("doc_id", "text").alias("print"))
    found = materialize(spark, docs.mapInArrow(_found, _FOUND), "substring-dedup")
    # Stored first, so that Spark knows its size and can split a hot anchor in the join.
    repeated = found.groupBy("anchor").count().where("count > 1").select("anchor")
    repeated = materialize(spark, repeated, "substring-dedup")
    found = materialize(spark, found.join(repeated, "anchor", "left_semi"), "substring-dedup")
    place = ("doc", "print", "start", "windows", "anchor", "lead")
    once = found.groupBy("content").agg((F.count("*") > 1).alias("copied"), *(F.first(c).alias(c) for c in place))
    once = materialize(spark, once, "substring-dedup")

    # Only contexts that share an anchor and differ have to be compared byte by byte.
    shared = once.groupBy("anchor").count().where("count > 1").select("anchor")
    picks = once.join(shared, "anchor").groupBy("doc", "print").agg(
        F.collect_list(F.struct("content", "anchor", "lead", "start", "windows", "copied")).alias("picks")
    )
    rows = docs.join(picks, ["doc", "print"]).select("text", "picks").mapInArrow(_read, _COMPARED)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(parts, "anchor").sortWithinPartitions("anchor", "content")
    masks = rows.mapInArrow(_merge, "content long, mask binary").union(
        once.where("copied").select("content", F.lit(None).cast("binary").alias("mask"))
    )
    runs = found.select("doc", "print", "start", "windows", "content").join(materialize(spark, masks, "substring-dedup"), "content")
    runs = runs.groupBy("doc", "print").agg(F.collect_set(F.struct("start", "windows", "mask")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            cuts = [_cut(t.as_py(), r.as_py()) for t, r in zip(texts, batch.column(2))]
            kept, removed, spans = zip(*cuts) if cuts else ((), (), ())
            sizes = [len(k) + r for k, r in zip(kept, removed)]
            columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(kept, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.join(runs, ["doc", "print"], "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated strings of 200 bytes take from each document, with a digest of the rest."""
    found = dedup_substrings(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
