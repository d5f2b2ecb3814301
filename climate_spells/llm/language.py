"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes with the counts of the bytes
that followed them. A byte's code length comes from the longest context the tree knows; a
byte that the context has not seen pays for an escape to the next shorter one. The counts
are frozen after training, so every code length can be worked out beforehand, and scoring
a text is a sum of looked-up values. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spells.llm import words

TRAINING_DOCUMENTS = 1000
MAX_CONTEXTS = 30_000
UNDETERMINED = "und"

_ORDER = 3
_START = 10  # a text begins as after a line feed
_EVIDENCE_BYTES = 50.0
_LETTERS = words.byte_class(bytes([*range(65, 91), *range(97, 123)]))


class Model(NamedTuple):
    """``bits[node, symbol]`` holds each language's code length of a symbol after the context
    ``node``; ``nodes`` gives the longest known context of three symbols. Bytes that training
    has not met all escape to the same value, so they share one symbol."""

    languages: list[str]
    symbols: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray


def contexts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The byte before each byte, the one before that, and so on, within each text."""
    out = []
    starts = offsets[:-1]
    for back in range(1, _ORDER + 1):
        shifted = np.full(len(data), _START, data.dtype)
        shifted[back:] = data[:-back]
        first = starts[:, None] + np.arange(back)
        shifted[first[first < offsets[1:, None]]] = _START
        out.append(shifted)
    return out


def _count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of every four bytes in a row, by language."""
    for batch in batches:
        for language in batch.column(0).unique():
            own = batch.filter(pc.equal(batch.column(0), language))
            for piece in words.text_slices(own.column(1)):
                grams = piece.data.astype(np.int64)
                for k, before in enumerate(contexts(piece.data, piece.offsets)):
                    grams |= before.astype(np.int64) << 8 * (k + 1)
                gram, count = np.unique(grams, return_counts=True)
                columns = [pa.array([language.as_py()] * len(gram), pa.string()), pa.array(gram), pa.array(count)]
                yield pa.record_batch(columns, ["lang", "gram", "n"])


def build_model(languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray, most: int = MAX_CONTEXTS) -> Model:
    """Work out all code lengths from the counts; ``most`` contexts of three bytes are kept."""
    seen = np.unique(gram & 0xFF)
    symbols = np.full(256, len(seen), np.int64)
    symbols[seen] = np.arange(len(seen))
    if _START not in seen:
        seen = np.append(seen, _START)
        symbols[_START] = len(seen) - 1
        symbols[np.setdiff1d(np.arange(256), seen)] = len(seen)
    size = len(seen) + 1
    coded = np.stack([symbols[gram >> 8 * k & 0xFF] for k in range(_ORDER + 1)])
    bits = np.full((1, size, len(languages)), 8.0)  # no context at all: every byte alike
    parent_of = np.zeros(1, np.int64)
    levels, total = [], 0
    keys = np.zeros(len(gram), np.int64)
    for order in range(_ORDER + 1):
        if order:
            keys = keys + coded[order] * size ** (order - 1)
        known, node = np.unique(keys, return_inverse=True)
        if order == _ORDER and len(known) > most:
            kept = np.sort(np.argsort(-np.bincount(node, weights=count), kind="stable")[:most])
            inside = np.isin(node, kept)
            known, node = known[kept], np.searchsorted(kept, node[inside])
            here, who, n = coded[0][inside], language[inside], count[inside]
        else:
            here, who, n = coded[0], language, count
        counts = np.zeros((len(known), size, len(languages)), np.float32)
        np.add.at(counts, (node, here, who), n)
        if order:
            parent_of = np.searchsorted(levels[-1][0], known % size ** (order - 1)) if order > 1 else np.zeros(len(known), np.int64)
        shorter = bits[parent_of]
        sums, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            own = np.where(counts > 0, np.log2((sums + kinds) / counts), np.log2((sums + kinds) / kinds) + shorter)
        bits = np.where(sums > 0, own, shorter)
        levels.append((known, bits, total))
        total += len(known)
    nodes = np.zeros(size**_ORDER, np.int32)
    every = np.arange(size**_ORDER)
    for order, (known, _, first) in enumerate(levels[1:], 1):
        place = np.minimum(np.searchsorted(known, every % size**order), len(known) - 1)
        nodes = np.where(known[place] == every % size**order, first + place, nodes).astype(np.int32)
    return Model(languages, symbols, nodes, np.concatenate([b for _, b, _ in levels]).astype(np.float32))


def code_lengths(piece: words.Slice, model: Model) -> np.ndarray:
    """Bits that each language needs for every text."""
    size = model.bits.shape[1]
    symbols = model.symbols[piece.data].astype(np.int32)
    coded = np.zeros(len(symbols), np.int32)
    for k, before in enumerate(contexts(piece.data, piece.offsets)):
        coded += model.symbols[before].astype(np.int32) * np.int32(size**k)
    bits = model.bits.reshape(-1, len(model.languages))[model.nodes[coded] * size + symbols]
    out = np.zeros((piece.rows, len(model.languages)))
    filled = np.flatnonzero(np.diff(piece.offsets))
    if len(filled):
        out[filled] = np.add.reduceat(bits, piece.offsets[filled], axis=0, dtype=np.float64)
    return out


def train(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Learn from about ``most`` documents of each language, chosen by a hash of their ids.

    ``docs`` has doc_id, text and lang; rows without a text or a language are left out.
    """
    docs = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    docs = docs.where("lang is not null and length(text) > 0")
    counts = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return Model([], np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 1, 0), np.float32))
    rate = F.lit(0.0)
    for name in languages:
        rate = F.when(F.col("lang") == name, min(1.0, most / counts[name])).otherwise(rate)
    sample = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(1_000_000)) / 1_000_000.0 < rate)
    grams = sample.select("lang", "text").mapInArrow(_count_slices, "lang string, gram long, n long")
    found = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    language = np.searchsorted(np.array(languages), np.array(found.column("lang").to_pylist()))
    return build_model(languages, language, found.column("gram").to_numpy(), found.column("n").to_numpy())


def identify(spark: SparkSession, docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred and score, the winner's share of probability on the evidence of
    ``_EVIDENCE_BYTES`` average bytes.

    Texts that are null or hold no letter are ``und`` with score 0; ties go to the language
    that sorts first. Repeated rows are scored each. Other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(model)  # bounded by contexts, symbols and languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.text_slices(batch.column(1)):
                lettered = words.per_row(_LETTERS[piece.data], piece.offsets) > 0
                for row in np.flatnonzero(~lettered & (np.diff(piece.offsets) > 0)).tolist():
                    text = piece.data[piece.offsets[row] : piece.offsets[row + 1]].tobytes().decode()
                    lettered[row] = any(c.isalpha() for c in text)
                names, scores = np.full(piece.rows, UNDETERMINED, object), np.zeros(piece.rows)
                if shared.value.languages:
                    bits = code_lengths(piece, shared.value)
                    bits *= np.minimum(1, _EVIDENCE_BYTES / np.maximum(np.diff(piece.offsets), 1))[:, None]
                    shares = np.exp2(bits.min(axis=1, keepdims=True) - bits)
                    names[lettered] = np.array(shared.value.languages, object)[np.argmin(bits, axis=1)][lettered]
                    scores[lettered] = (1 / shares.sum(axis=1))[lettered]
                columns = [batch.column(0).slice(piece.first_row, piece.rows), pa.array(names, pa.string()), pa.array(scores)]
                yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """The fold that is never learnt from: a third of the documents, by a checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of all documents, learning from those outside the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify(spark, docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
