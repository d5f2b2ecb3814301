"""Benchmark decontamination: find test passages that documents repeat word for word.

Every slice of documents gets a suffix array over its words, down to the depth of a test
window, and every suffix of the test items is searched in it by bisection. Suffixes that
leave the test vocabulary within their window cannot match, so the array leaves them out.
The work is local to a slice: a passage that a third of all documents share costs no more
than any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spells.llm import words
from climate_spells.plans.workspace import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 32 << 20

_WORD = words.byte_class(bytes([*range(48, 58), *range(97, 123), *range(128, 256)]))
_FOUND = "doc_id long, n_words long, hit_from array<long>, hit_to array<long>, items array<string>"


class TestSuffixes(NamedTuple):
    """The windows that start the suffixes of test items, each once, with the items that
    hold it (``items[holders[bounds[w]:bounds[w + 1]]]``)."""

    vocabulary: np.ndarray
    known: np.ndarray
    depth: int
    lengths: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    holders: np.ndarray
    bounds: np.ndarray
    items: list[str]


def _keys(ranks: np.ndarray) -> np.ndarray:
    """Rows of word ranks as byte strings that compare like the rows."""
    return np.ascontiguousarray(ranks.astype(">u4")).view(f"S{4 * ranks.shape[1]}").ravel()


def _words_of(piece: words.Slice) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the number of the first word of every text."""
    low = words.lower_ascii(piece.data)
    starts, ends = words.runs(_WORD[low], piece.offsets)
    return words.hash_spans(low, starts, ends), np.searchsorted(starts, piece.offsets)


def _windows(ranks: np.ndarray, at: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """The next ``depth`` ranks from each place; zero from its end on."""
    places = at[:, None] + np.arange(depth)
    return np.where(places < ends[:, None], ranks[np.minimum(places, len(ranks) - 1)], 0)


def prepare_tests(items: list[str | None], texts: list[str | None], depth: int = WINDOW_WORDS) -> TestSuffixes:
    """Cut the items into windows: every ``depth`` consecutive words, or the whole of a shorter item."""
    hashes, at, ends, owner = [], [], [], []
    base = 0
    for piece in words.text_slices(pa.array(texts, pa.string())):
        found, bounds = _words_of(piece)
        for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            starts = np.arange(start, max(end - depth, start) + 1 if end > start else start)
            at.append(starts + base)
            ends.append(np.minimum(starts + depth, end) + base)
            owner.append(np.full(len(starts), piece.first_row + i))
        hashes.append(found)
        base += len(found)
    empty = [np.zeros(0, np.int64)]
    every = np.concatenate(hashes or [np.zeros(0, np.uint64)])
    at, ends, owner = (np.concatenate(x or empty) for x in (at, ends, owner))
    vocabulary, ranks = np.unique(every, return_inverse=True)
    known = np.zeros(1 << 20, bool)
    known[vocabulary >> np.uint64(44)] = True
    rows = _windows(ranks + 1, at, ends, depth) if len(at) else np.zeros((0, depth), np.int64)
    _, first, which = np.unique(_keys(rows), return_index=True, return_inverse=True)
    pairs = np.unique(np.stack([which, owner], axis=1), axis=0) if len(at) else np.zeros((0, 2), np.int64)
    rows = rows[first]
    return TestSuffixes(
        vocabulary, known, depth, np.count_nonzero(rows, axis=1), _keys(rows), _keys(np.where(rows == 0, 0xFFFFFFFF, rows)),
        pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(first) + 1)), items,
    )


def search_slice(piece: words.Slice, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Search all test suffixes in one slice: the first word of every text, and for each
    occurrence the window's number and the word it starts at."""
    hashes, bounds = _words_of(piece)
    none = np.zeros(0, np.int64)
    if not len(hashes) or not len(tests.lengths):
        return bounds, none, none
    ranks = np.zeros(len(hashes), np.int64)
    maybe = np.flatnonzero(tests.known[hashes >> np.uint64(44)])
    place = np.minimum(np.searchsorted(tests.vocabulary, hashes[maybe]), len(tests.vocabulary) - 1)
    ranks[maybe] = np.where(tests.vocabulary[place] == hashes[maybe], place + 1, 0)
    at = np.flatnonzero(ranks)
    stops = np.append(np.flatnonzero(ranks == 0), len(ranks))
    ends = np.minimum(stops[np.searchsorted(stops, at)], bounds[np.searchsorted(bounds, at, "right")])
    long_enough = ends - at >= tests.lengths.min()
    at, ends = at[long_enough], ends[long_enough]
    if not len(at):
        return bounds, none, none
    suffixes = _keys(_windows(ranks, at, ends, tests.depth))
    order = np.argsort(suffixes)
    suffixes = suffixes[order]
    first = np.searchsorted(suffixes, tests.lowest, "left")
    count = np.maximum(np.searchsorted(suffixes, tests.highest, "right") - first, 0)
    window = np.repeat(np.arange(len(count)), count)
    nth = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
    return bounds, window, at[order[first[window] + nth]]


def _search_texts(
    batches: Iterator[pa.RecordBatch], tests: TestSuffixes, keep_text: bool
) -> Iterator[pa.RecordBatch]:
    """Add what one block of test items finds to what earlier blocks found."""
    for batch in batches:
        earlier = batch.num_columns > 2
        for piece in words.text_slices(batch.column(1)):
            bounds, window, place = search_slice(piece, tests)
            change = np.zeros(bounds[-1] + 1, np.int64)
            np.add.at(change, place, 1)
            np.add.at(change, place + tests.lengths[window], -1)
            rows = [piece.first_row + i for i in range(piece.rows)]
            items: list[list[str]] = [batch.column("items")[r].as_py() if earlier else [] for r in rows]
            if earlier:
                for i, r in enumerate(rows):
                    np.add.at(change, batch.column("hit_from")[r].values.to_numpy() + bounds[i], 1)
                    np.add.at(change, batch.column("hit_to")[r].values.to_numpy() + bounds[i], -1)
            starts, ends = words.runs(np.cumsum(change[:-1]) > 0, bounds)
            text = np.searchsorted(bounds, place, "right") - 1
            for i, w in np.unique(np.stack([text, window], axis=1), axis=0).tolist():
                items[i] += [tests.items[k] for k in tests.holders[tests.bounds[w] : tests.bounds[w + 1]]]
            lists = np.searchsorted(starts, bounds)
            own = np.repeat(bounds[:-1], np.diff(lists))
            columns = [
                batch.column(0).slice(piece.first_row, piece.rows),
                pa.array(np.diff(bounds)),
                pa.ListArray.from_arrays(lists.astype(np.int32), starts - own),
                pa.ListArray.from_arrays(lists.astype(np.int32), ends - own),
                pa.array([sorted(set(x) - {None}) for x in items], pa.list_(pa.string())),
            ]
            names = ["doc_id", "n_words", "hit_from", "hit_to", "items"]
            if keep_text:
                columns.append(batch.column(1).slice(piece.first_row, piece.rows))
            yield pa.record_batch(columns, [*names, "text"][: len(columns)])


def find_test_passages(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """For every document, the word ranges that test items cover and the items themselves.

    Returns doc_id, n_words, hit_from and hit_to (the verbatim stretches, in words, ends
    exclusive, longest possible) and items (ids as strings, each once). A null text has no
    words; an item without words matches nothing; items without an id cover words but are not
    listed, and rows that share an id are one item. Documents that share an id stay rows of their own.
    Other columns are ignored, and empty tables give empty or clean results. Test items
    beyond ``block_bytes`` are searched in several passes over the documents, so what each
    task holds of them stays bounded.
    """
    tests = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    tests = tests.where("text is not null")
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    for k in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        block = spark.sparkContext.broadcast(prepare_tests([r.item_id for r in rows], [r.text for r in rows], window))
        more = k + 1 < blocks
        found = found.mapInArrow(
            lambda batches, block=block, more=more: _search_texts(batches, block.value, more),
            _FOUND + ", text string" * more,
        )
        if more:
            found = materialize(spark, found, "decontamination").select("doc_id", "text", "hit_from", "hit_to", "items")
    return found


def hit_words() -> Column:
    """The number of words that the found stretches cover."""
    lengths = F.zip_with("hit_from", "hit_to", lambda a, b: b - a)
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the share of it that benchmark items cover, and a digest of the items."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_test_passages(spark, docs, benchmark).select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit_from") > 0).alias("contaminated"),
    )
