"""Toxicity by the nearest labelled examples.

The examples, a bounded sample of the labelled documents, form an inverted index over all
their words. A word weighs its inverse document frequency in the whole corpus times how far
it separates the two labels among the examples (chi-square), so words that say nothing
about toxicity don't decide which examples are near.

The examples stand in blocks. Postings of rare words are added up first. For the words that
many examples hold, each block keeps the largest weight, which bounds its cosines, and only
blocks that can still hold one of the nearest are read. The examples found vote by their
cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spells.llm import words

TOXIC_EXAMPLES = 2000
CLEAN_EXAMPLES = 6000
NEIGHBOURS = 15
REJECT = 0.3

_BLOCK = 128
_COMMON = 1 / 32  # share of the examples from which a word's postings are stored densely
_DOUBT = 0.1  # cosine that the base rate weighs in a vote
_ROWS = 128
_ROUNDING = 1e-5
_LETTER = words.byte_class(bytes([*range(97, 123), *range(128, 256)]))


class Terms(NamedTuple):
    """The terms of texts, one entry for each text and distinct term."""

    text: np.ndarray
    term: np.ndarray
    value: np.ndarray


class Index(NamedTuple):
    """Terms (hashes in order) with their weights, and the examples' normalised vectors.

    ``dense`` is a common term's row in ``vectors`` (terms by examples), -1 for a rare term,
    whose postings are ``holders`` and ``values`` between its ``bounds``.
    """

    terms: np.ndarray
    weights: np.ndarray
    dense: np.ndarray
    vectors: np.ndarray
    largest: np.ndarray
    bounds: np.ndarray
    holders: np.ndarray
    values: np.ndarray
    toxic: np.ndarray
    rarity: np.ndarray
    ids: np.ndarray
    base_rate: float


def text_words(piece: words.Slice) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a slice (a run of letters, A-Z in lower case), and its text."""
    low = words.lower_ascii(piece.data)
    starts, ends = words.runs(_LETTER[low], piece.offsets)
    return words.hash_spans(low, starts, ends), np.searchsorted(piece.offsets, starts, "right") - 1


def count_terms(hashes: np.ndarray, text: np.ndarray, terms: np.ndarray) -> Terms:
    """How often each text holds each of the known terms."""
    if not len(terms):
        return Terms(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = terms[place] == hashes
    pairs, counts = np.unique(text[known] * len(terms) + place[known], return_counts=True)
    return Terms(*np.divmod(pairs, len(terms)), counts)


def weigh(counted: Terms, weights: np.ndarray, rows: int) -> Terms:
    """Turn counts into vectors of length one."""
    value = (np.log1p(counted.value) * weights[counted.term]).astype(np.float32)
    norm = np.sqrt(np.bincount(counted.text, weights=value**2, minlength=rows)).astype(np.float32)
    return counted._replace(value=value / norm[counted.text])


def build_index(ids: np.ndarray, toxic: np.ndarray, counted: Terms, terms: np.ndarray, idf: np.ndarray, rates: dict[int, float]) -> Index:
    """Index the examples by all terms that differ at all between the labels.

    ``rates`` holds the share of each label's documents that became examples; votes are
    weighted by their inverse, so scores follow the labels' frequencies in the corpus.
    """
    n, n_toxic = len(toxic), toxic.sum()
    with_term = np.bincount(counted.term, minlength=len(terms))
    toxic_with = np.bincount(counted.term, weights=toxic[counted.text], minlength=len(terms))
    share = with_term / max(1, n)
    gap = toxic_with / max(1, n_toxic) - (with_term - toxic_with) / max(1, n - n_toxic)
    weights = idf * gap**2 / np.maximum(share * (1 - share), 1 / (n + 1))
    useful = weights > 0
    told = useful[counted.term]
    counted = Terms(counted.text[told], (np.cumsum(useful, dtype=np.int32) - 1)[counted.term[told]], counted.value[told])
    terms, weights, with_term = terms[useful], weights[useful], with_term[useful]
    text, term, value = weigh(counted, weights, n)

    # Examples with the same strongest term share blocks.
    strongest = np.zeros(n, np.int64)
    rising = np.argsort(value, kind="stable")
    strongest[text[rising]] = term[rising]
    order = np.lexsort((strongest, toxic))
    text = np.argsort(order).astype(np.int32)[text]

    common = with_term > n * _COMMON
    dense = np.where(common, np.cumsum(common) - 1, -1)
    vectors = np.zeros((common.sum(), n), np.float32)
    often = common[term]
    vectors[dense[term[often]], text[often]] = value[often]
    starts = np.arange(0, n, _BLOCK)
    largest = np.maximum.reduceat(vectors, starts, axis=1) if n else vectors
    by_term = np.flatnonzero(~often)[np.argsort(term[~often], kind="stable")]
    bounds = np.searchsorted(term[by_term], np.arange(len(terms) + 1))
    rarity = np.array([1 / rates[int(x)] for x in toxic])
    base_rate = float((rarity * toxic).sum() / rarity.sum()) if n else 0.0
    return Index(
        terms, weights, dense, vectors, largest, bounds, text[by_term], value[by_term],
        toxic[order], rarity[order], ids[order], base_rate,
    )


def nearest(found: Terms, rows: int, index: Index, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Cosines and numbers of the ``count`` nearest examples of each row, nearest first."""
    best = np.zeros((rows, count), np.float32)
    which = np.full((rows, count), -1)
    examples = len(index.ids)
    if not examples or not len(found.text):
        return best, which
    place = index.dense[found.term]
    first, size = index.bounds[found.term], index.bounds[found.term + 1] - index.bounds[found.term]
    posting = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
    cell = np.repeat(found.text * examples, size) + index.holders[posting]
    rare = np.bincount(cell, weights=np.repeat(found.value, size) * index.values[posting], minlength=rows * examples)
    rare = rare.astype(np.float32).reshape(rows, examples)
    common = np.zeros((rows, len(index.vectors)), np.float32)
    common[found.text[place >= 0], place[place >= 0]] = found.value[place >= 0]
    bounds = np.maximum.reduceat(rare, np.arange(0, examples, _BLOCK), axis=1) + common @ index.largest + _ROUNDING
    bounds[bounds <= _ROUNDING] = 0
    for block in np.argsort(-bounds.max(axis=0)):
        open_rows = np.flatnonzero(bounds[:, block] > best[:, -1])
        if not len(open_rows):
            continue
        part = slice(block * _BLOCK, (block + 1) * _BLOCK)
        cosines = rare[open_rows, part] + common[open_rows] @ index.vectors[:, part]
        numbers = np.broadcast_to(np.arange(part.start, part.start + cosines.shape[1]), cosines.shape)
        both = np.concatenate([best[open_rows], cosines], axis=1)
        top = np.argsort(-both, axis=1, kind="stable")[:, :count]
        best[open_rows] = np.take_along_axis(both, top, axis=1)
        which[open_rows] = np.take_along_axis(np.concatenate([which[open_rows], numbers], axis=1), top, axis=1)
    return best, np.where(best > 0, which, -1)


def score_texts(column: pa.Array, index: Index, count: int = NEIGHBOURS) -> Iterator[tuple[np.ndarray, list[list[int]]]]:
    """Scores and the ids of the three nearest examples, for consecutive texts."""
    for piece in words.text_slices(column):
        hashes, text = text_words(piece)
        for first in range(0, piece.rows, _ROWS):
            rows = min(_ROWS, piece.rows - first)
            if not len(index.ids):
                yield np.full(rows, index.base_rate), [[]] * rows
                continue
            start, end = np.searchsorted(text, [first, first + rows])
            found = weigh(count_terms(hashes[start:end], text[start:end] - first, index.terms), index.weights, rows)
            cosines, which = nearest(found, rows, index, count)
            votes = cosines * index.rarity[which]
            # A vote also holds the base rate, which decides where nothing is near.
            doubt = _DOUBT * index.rarity.mean()
            scores = ((votes * index.toxic[which]).sum(axis=1) + doubt * index.base_rate) / (votes.sum(axis=1) + doubt)
            yield scores, [index.ids[w[w >= 0]].tolist() for w in which[:, :3]]


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of every example with their counts."""
    for batch in batches:
        for piece in words.text_slices(batch.column(1)):
            hashes, text = text_words(piece)
            terms = np.unique(hashes)
            counted = count_terms(hashes, text, terms)
            bounds = np.searchsorted(counted.text, np.arange(piece.rows + 1)).astype(np.int32)
            columns = [batch.column(k).slice(piece.first_row, piece.rows) for k in (0, 2)]
            columns += [pa.ListArray.from_arrays(bounds, x) for x in (terms[counted.term].view(np.int64), counted.value.astype(np.int32))]
            yield pa.record_batch(columns, ["doc_id", "toxic", "terms", "counts"])


def document_frequencies(spark: SparkSession, docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many of all documents each of the terms stands."""
    shared = spark.sparkContext.broadcast(terms)  # bounded by the examples

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for piece in words.text_slices(batch.column(0)):
                total += np.bincount(count_terms(*text_words(piece), shared.value).term, minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["term", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "term long, n long")
    summed = counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(len(terms), np.int64)
    found[summed["term"].to_numpy()] = summed["n"].to_numpy()
    return found


def learn(spark: SparkSession, docs: DataFrame, labels: DataFrame, toxic: int = TOXIC_EXAMPLES, clean: int = CLEAN_EXAMPLES) -> Index:
    """Index about ``toxic`` and ``clean`` examples, chosen by a hash of their ids.

    Labels other than 0 and 1, and labels of missing or null texts, are left out. An id that
    occurs more than once gives one example. Document frequencies come from all of ``docs``.
    """
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    labels = labels.where("doc_id is not null and toxic in (0, 1)")
    counts = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    rates = {k: min(1.0, most / counts[k]) for k, most in ((0, clean), (1, toxic)) if k in counts}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("example")), F.lit(1_000_000)) / 1_000_000.0
    limit = F.when(F.col("toxic") == 1, rates.get(1, 0.0)).otherwise(rates.get(0, 0.0))
    chosen = labels.where(draw < limit)  # about toxic + clean rows at most
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.where("text is not null").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    rows = texts.mapInArrow(_example_terms, "doc_id long, toxic int, terms array<long>, counts array<int>")
    rows = rows.groupBy("doc_id").agg(F.min(F.struct("toxic", "terms", "counts")).alias("one"))
    examples = rows.select("doc_id", "one.*").orderBy("doc_id").toArrow().combine_chunks()
    ids, toxic_ids, held, times = (examples[c].combine_chunks() for c in ("doc_id", "toxic", "terms", "counts"))
    terms, term = np.unique(held.flatten().to_numpy().view(np.uint64), return_inverse=True)
    text = np.repeat(np.arange(len(ids), dtype=np.int32), held.value_lengths().to_numpy())
    counted = Terms(text, term.astype(np.int32), times.flatten().to_numpy())
    del examples, held, term  # the driver holds the examples' terms once
    idf = np.log((1 + docs.count()) / np.maximum(document_frequencies(spark, docs, terms), 1))
    return build_index(ids.to_numpy(), toxic_ids.to_numpy().astype(np.int64), counted, terms, idf, rates)


def score_toxicity(spark: SparkSession, docs: DataFrame, index: Index, reject: float = REJECT) -> DataFrame:
    """doc_id, score, predicted and the ids of the nearest examples as evidence.

    Null texts, empty texts and texts without a known term score the base rate of label 1.
    Repeated rows are scored each. Other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(index)  # bounded by the number of examples and their words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for scores, evidence in score_texts(batch.column(1), shared.value):
                columns = [batch.column(0).slice(at, len(scores)), pa.array(scores.astype(np.float64))]
                columns += [pa.array((scores >= reject).astype(np.int32)), pa.array(evidence, pa.list_(pa.int64()))]
                at += len(scores)
                yield pa.record_batch(columns, ["doc_id", "score", "predicted", "evidence"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, score double, predicted int, evidence array<long>")


def held_out() -> Column:
    """The fold whose labels are never learnt: a quarter of the documents, by a checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with examples from outside the held-out fold."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    index = learn(spark, docs, labels.where(~held_out()))
    return score_toxicity(spark, docs, index).select("doc_id", held_out().alias("held_out"), "score", "predicted", "evidence")
