"""Near-duplicate documents by SimHash fingerprints, with a covering code for anchors.

Two fingerprints that differ in at most four of 64 bits differ in at most one bit of their
first 23 bits, or in at most one of the next 23, or in none of the last 18. The words of
the binary Golay code are anchors for the 23-bit parts: every part lies within three bits
of exactly one anchor. A fingerprint goes to every anchor within four bits, about five of
4,096, so each pair to be linked meets at the anchor nearest to one of the two. The last
18 bits are their own anchor. Only fingerprints at one anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spells.llm import words
from climate_spells.operators.components import connected_components
from climate_spells.plans.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
ANCHOR_ROWS = 20_000

_PART_BITS = 23
_LAST_BITS = 64 - 2 * _PART_BITS
_SEED = 42
_GOLAY = 0b101011100011  # generator polynomial of the binary Golay code
_COMPARED = 200_000


def _golay_errors() -> tuple[np.ndarray, np.ndarray]:
    """Error patterns of at most four bits by syndrome, and where each syndrome's begin.

    Adding a pattern of its syndrome to a word gives a code word within four bits.
    """
    patterns = np.zeros(1, np.int64)
    for _ in range(MAX_DISTANCE):
        patterns = np.unique(np.concatenate([patterns, (patterns[:, None] ^ (1 << np.arange(_PART_BITS))).ravel()]))
    syndromes = golay_syndrome(patterns)
    order = np.lexsort((np.bitwise_count(patterns), syndromes))
    return patterns[order], np.searchsorted(syndromes[order], np.arange((1 << 11) + 1))


def golay_syndrome(values: np.ndarray) -> np.ndarray:
    """The remainder of 23-bit words by the generator polynomial; zero for code words."""
    values = values.astype(np.int64)
    for bit in range(_PART_BITS - 1, 10, -1):
        values = np.where(values >> bit & 1, values ^ (_GOLAY << (bit - 11)), values)
    return values


def anchors(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every anchor of every fingerprint: the row, the anchor, and if it is the row's nearest."""
    patterns, starts = _golay_errors()
    rows, keys, nearest = [], [], []
    for part in range(2):
        value = (fingerprints >> np.uint64(_PART_BITS * part) & np.uint64((1 << _PART_BITS) - 1)).astype(np.int64)
        syndrome = golay_syndrome(value)
        count = starts[syndrome + 1] - starts[syndrome]
        row = np.repeat(np.arange(len(value)), count)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        rows.append(row)
        keys.append(part << _PART_BITS | value[row] ^ patterns[starts[syndrome][row] + nth])
        nearest.append(nth == 0)
    rows.append(np.arange(len(fingerprints)))
    keys.append(2 << _PART_BITS | (fingerprints >> np.uint64(64 - _LAST_BITS)).astype(np.int64))
    nearest.append(np.ones(len(fingerprints), bool))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(nearest)


def fingerprint_slice(piece: words.Slice, size: int) -> np.ndarray:
    """The SimHash of every text: each bit is what over half of its shingles' hashes have."""
    low = words.lower_ascii(piece.data)
    member = ~words.WHITE_SPACE[low]
    starts, ends = words.runs(member, piece.offsets)
    bounds = np.searchsorted(starts, piece.offsets)
    # One white-space character stays after each word, so a shingle is one stretch of bytes.
    keep = member.copy()
    keep[1:] |= member[:-1]
    place = np.concatenate([[0], np.cumsum(keep)])
    text = np.where(member, low, np.uint8(32))[keep].tobytes()
    word_count = np.diff(bounds)
    shingles = np.where(word_count >= size, word_count - size + 1, np.minimum(word_count, 1))
    first = np.repeat(bounds[:-1] - (np.cumsum(shingles) - shingles), shingles) + np.arange(shingles.sum())
    last = np.minimum(first + size, np.repeat(bounds[1:], shingles)) - 1
    spans = zip(place[starts[first]].tolist(), place[ends[last]].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[s:e], _SEED) for s, e in spans), np.uint64, len(first))
    prints = np.zeros(piece.rows, np.uint64)
    filled = np.flatnonzero(shingles)
    if len(filled):
        begin = (np.cumsum(shingles) - shingles)[filled]
        for bit in range(64):
            ones = np.add.reduceat(hashes >> np.uint64(bit) & np.uint64(1), begin)
            prints[filled] |= (2 * ones.astype(np.int64) > shingles[filled]).astype(np.uint64) << np.uint64(bit)
    return prints


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint of every text, as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint_slice(piece, shingle_words) for piece in words.text_slices(batch.column(1))]
            prints = np.concatenate(found or [np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(prints)], ["doc_id", "print"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, print long")


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, prints = (batch.column(k).to_numpy() for k in range(2))
        for at in range(0, len(node), 1 << 16):
            row, anchor, nearest = anchors(prints[at : at + (1 << 16)].view(np.uint64))
            columns = [anchor, nearest, node[at + row], prints[at + row]]
            yield pa.record_batch([pa.array(c) for c in columns], ["anchor", "nearest", "node", "print"])


def link_cells(cell: np.ndarray, nearest: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare the rows of each cell (cells in order); a row of each linked set, for every other.

    Rows are compared with the next, the second next and so on, all cells at once. Only
    links that join two sets are kept, so a cell gives fewer links than it has rows.
    """
    root = np.arange(len(cell))
    size = int(np.diff(np.append(np.flatnonzero(np.diff(cell, prepend=-1)), len(cell))).max(initial=0))
    alive = np.arange(len(cell))
    for gap in range(1, size):
        alive = alive[alive + gap < len(cell)]
        alive = alive[cell[alive] == cell[alive + gap]]
        close = np.bitwise_count((prints[alive] ^ prints[alive + gap]).view(np.uint64)) <= distance
        one = alive[close]
        one = one[(nearest[one] | nearest[one + gap]) & (root[one] != root[one + gap])]
        for i in one.tolist():
            a, b = int(root[i]), int(root[i + gap])
            while root[a] != a:
                a = int(root[a])
            while root[b] != b:
                b = int(root[b])
            root[max(a, b)] = min(a, b)
        if len(one):
            while np.any(root[root] != root):
                root = root[root]
    joined = np.flatnonzero(root != np.arange(len(root)))
    return joined, root[joined]


def _link(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    def links(rows: pa.Table) -> pa.RecordBatch:
        cell, nearest, node, prints = (rows.column(k).to_numpy() for k in range(4))
        one, other = link_cells(cell, nearest, prints, distance)
        return pa.record_batch([pa.array(node[one]), pa.array(node[other])], ["a", "b"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(x.num_rows for x in waiting) >= _COMPARED:
            rows = pa.Table.from_batches(waiting)
            cell = rows.column(0).to_numpy()
            cut = int(np.searchsorted(cell, cell[-1]))  # the last cell may go on in the next batch
            if cut:
                yield links(rows.slice(0, cut))
            waiting = rows.slice(cut).to_batches()
    if waiting:
        yield links(pa.Table.from_batches(waiting))


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
    anchor_rows: int = ANCHOR_ROWS,
) -> DataFrame:
    """Each document's fingerprint and component: the smallest doc_id reachable over links.

    Fingerprints of at most ``distance`` (four or less) differing bits are linked. Texts
    with too few words are one shingle; null texts and texts without words have the
    fingerprint zero and are linked like any other. Repeated rows each stay a row of the
    same component. Documents without an id get a component only from others. Other columns
    are ignored. Equal fingerprints count once in the comparison, and an anchor with more
    than ``anchor_rows`` of them is split into cells that together hold every pair.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the anchors find pairs of at most {MAX_DISTANCE} differing bits, not {distance}")
    printed = materialize(spark, fingerprints(docs, shingle_words), "simhash")
    distinct = printed.groupBy("print").agg(F.min("doc_id").alias("node"))
    known = materialize(spark, distinct.where("node is not null").select("node", "print"), "simhash")
    placed = known.mapInArrow(_to_anchors, "anchor long, nearest boolean, node long, print long")
    placed = materialize(spark, placed, "simhash")
    # Few anchors are this full: each takes that many fingerprints.
    full = placed.groupBy("anchor").agg(F.ceil(F.count("*") / anchor_rows).cast("int").alias("chunks")).where("chunks > 1")
    placed = placed.join(F.broadcast(full) if full.count() < 10_000 else full, "anchor", "left")
    chunks = F.coalesce("chunks", F.lit(1))
    own = F.pmod(F.xxhash64("node"), chunks)
    pairs = F.transform(F.sequence(F.lit(0), chunks - 1), lambda k: F.least(own, k) * chunks + F.greatest(own, k))
    celled = placed.select(F.explode(F.array_distinct(pairs)).alias("pair"), "anchor", "nearest", "node", "print")
    celled = celled.select(F.xxhash64("anchor", "pair").alias("cell"), "nearest", "node", "print")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    celled = celled.repartition(parts, "cell").sortWithinPartitions("cell")
    links = celled.mapInArrow(lambda batches: _link(batches, distance), "a long, b long")
    reached = connected_components(spark, links)
    classes = known.join(reached, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return printed.join(classes, "print", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
