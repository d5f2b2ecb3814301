"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes into tokens of their own. Each token's start is looked up
among the other side's starts of the same document, which gives the token that covers it.
Both directions together are all overlaps. Where the two sides start a token at one byte, a
group of tokens ends on either side and the next begins, so a group is the shortest stretch
that both can write. Models with different vocabularies can so share token-level labels,
losses and probabilities.

How often two tokens share a group over the whole corpus tells which are each other's best
counterparts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climate_spells.llm import words
from climate_spells.llm.tokens import tokenizer_path
from climate_spells.plans.workspace import materialize

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

_SPACE = 32
_META_SPACE = "▁"
_SLICE_BYTES = 1 << 20
_TABLE_BITS = 20
_POOL_IDS = 1 << 22
_JOINED_PARTS = 32
_CHUNK_TOKENS = 1 << 19
_CELL = 8
_LARGE_GROUP = 1 << 10


class ByteLevelSide:
    """A byte-level BPE vocabulary of the ``tokenizers`` library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = sorted(set(range(256)) - set(printable))
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.pieces = [b""] * (max(vocabulary.values()) + 1)
        for entry, i in vocabulary.items():
            self.pieces[i] = bytes(byte_of[c] for c in entry) if all(c in byte_of for c in entry) else b""

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of texts that begin with a space."""
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class SentencePieceSide:
    """A SentencePiece BPE vocabulary that puts a space before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=path)
        names = [self.processor.id_to_piece(i) for i in range(self.processor.vocab_size())]
        if any(_META_SPACE in name.lstrip(_META_SPACE) for name in names):
            raise ValueError(f"{path}: texts can't be cut before spaces, as it has pieces that go on after one")
        self.space = self.processor.piece_to_id(_META_SPACE)
        self.pieces = [
            bytes([int(name[3:5], 16)]) if self.processor.is_byte(i) else name.replace(_META_SPACE, " ").encode()
            for i, name in enumerate(names)
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of texts that begin with a space, which the library adds, but not to an empty text."""
        return [ids or [self.space] for ids in self.processor.encode([t[1:] for t in texts], num_threads=1)]


class PairEncoder:
    """Encodes texts with both tokenizers, remembering the parts they are made of.

    Neither side merges a space into what comes before it, so a text is cut before each space
    that follows something else, and a corpus repeats most of these parts. Their ids are kept
    in a table of fixed size, by the parts' hashes.
    """

    def __init__(self, byte_path: str, piece_path: str):
        self.sides = ByteLevelSide(byte_path), SentencePieceSide(piece_path)
        self.lengths = [np.array([len(p) for p in side.pieces], np.int64) for side in self.sides]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(1 << _TABLE_BITS, np.uint64)
        # For either side, where a part's ids begin in the pool, and how many there are.
        self.places = np.zeros((2, 2, 1 << _TABLE_BITS), np.int32)
        self.same = np.zeros(1 << _TABLE_BITS, bool)
        self.pools = [np.zeros(0, np.int32), np.zeros(0, np.int32)]

    def _ids(self, side: int, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all parts, how many each has, and whether their bytes are the part's.

        The parts may follow each other in a text, so many are encoded as one; if any bytes
        differ, each is encoded by itself.
        """
        tokenizer, joined = self.sides[side], b"".join(parts)
        texts = [b"".join(parts[i : i + _JOINED_PARTS]).decode() for i in range(0, len(parts), _JOINED_PARTS)]
        ids = np.fromiter(chain.from_iterable(tokenizer.encode(texts)), np.int32)
        ends, size = np.cumsum(self.lengths[side][ids]), np.cumsum([len(p) for p in parts], dtype=np.int64)
        last = np.searchsorted(ends, size, "right")
        if b"".join(map(tokenizer.pieces.__getitem__, ids.tolist())) == joined and np.array_equal(ends[last - 1], size):
            return ids, np.diff(last, prepend=0), np.ones(len(parts), bool)
        if len(parts) == 1:
            return ids, np.array([len(ids)]), np.zeros(1, bool)
        each = [self._ids(side, [part]) for part in parts]
        return tuple(np.concatenate(x) for x in zip(*each))

    def _learn(self, hashes: np.ndarray, parts: list[bytes], solid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode new parts and remember them; returns their places and whether their bytes are
        kept. Only those that end in a ``solid`` character are encoded together."""
        places, same = np.zeros((2, 2, len(parts)), np.int32), np.ones(len(parts), bool)
        groups = [np.flatnonzero(solid), *np.flatnonzero(~solid)[:, None]]
        for side in range(2):
            used, added = len(self.pools[side]), []
            for rows in groups:
                ids, count, kept = self._ids(side, [parts[i] for i in rows.tolist()])
                places[side, :, rows] = np.stack([used + np.cumsum(count) - count, count], axis=1)
                same[rows] &= kept
                used += len(ids)
                added.append(ids)
            self.pools[side] = np.concatenate([self.pools[side], *added])
        at = (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        # Of new parts that share a slot, the last one owns it.
        _, last = np.unique(at[::-1], return_index=True)
        last = len(at) - 1 - last
        self.keys[at[last]], self.places[:, :, at[last]], self.same[at[last]] = hashes[last], places[:, :, last], same[last]
        return places, same

    def encode(self, piece: words.Slice) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Each side's ids of all texts of a slice, and how many each text has."""
        if max(map(len, self.pools)) > _POOL_IDS:
            self._forget()
        filled = np.diff(piece.offsets) > 0
        data = np.insert(piece.data, piece.offsets[:-1][filled], _SPACE)
        offsets = piece.offsets + np.concatenate([[0], np.cumsum(filled)])
        solid = _solid(data)
        cut = np.append((data[1:] == _SPACE) & solid[:-1], np.zeros(min(len(data), 1), bool))
        cut = np.roll(cut, 1)
        cut[offsets[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        text = np.searchsorted(offsets, starts, "right") - 1
        hashes = words.hash_spans(data, starts, ends) | np.uint64(1)
        slots = (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        places, same = self.places[:, :, slots], self.same[slots]
        missing = np.flatnonzero(self.keys[slots] != hashes)
        if len(missing):
            new, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            first, raw = missing[first], data.tobytes()
            parts = [raw[s:e] for s, e in zip(starts[first].tolist(), ends[first].tolist())]
            learned, kept = self._learn(new, parts, solid[ends[first] - 1])
            places[:, :, missing], same[missing] = learned[:, :, back], kept[back]
        lost = np.zeros(piece.rows, bool)
        lost[text[~same]] = True
        places, text = places[:, :, ~lost[text]].astype(np.int64), text[~lost[text]]
        ids = [pool[np.repeat(s - np.cumsum(n) + n, n) + np.arange(n.sum())] for pool, (s, n) in zip(self.pools, places)]
        return ids, [np.bincount(text, n, piece.rows).astype(np.int64) for _, n in places]


def _solid(data: np.ndarray) -> np.ndarray:
    """True for the last byte of characters that are surely no white space.

    White space beyond ASCII starts with the bytes C2 or E1 to E3, as many other characters do,
    so none of these counts.
    """
    before = np.concatenate([np.zeros(2, np.uint8), data])
    wide = (data >= 128) & (before[1:-1] != 0xC2) & ((before[:-2] < 0xE1) | (before[:-2] > 0xE3))
    return (data > _SPACE) & (data < 127) | wide


@cache
def pair_encoder(byte_path: str, piece_path: str) -> PairEncoder:
    """One encoder for each Python worker, which keeps what it remembers between tasks."""
    return PairEncoder(byte_path, piece_path)


def covering_tokens(counts: list[np.ndarray], lengths: list[np.ndarray]) -> list[np.ndarray]:
    """For each token of either side, the other side's token of its document that covers its
    start; tokens are numbered through all documents."""
    sides = []
    for count, length in zip(counts, lengths):
        document = np.repeat(np.arange(len(count)), count)
        sides.append(pd.DataFrame({"start": np.cumsum(length) - length, "document": document, "token": np.arange(len(length))}))
    return [
        pd.merge_asof(one[["start", "document"]], other, on="start", by="document")["token"].to_numpy(np.int64)
        for one, other in (sides, sides[::-1])
    ]


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(counts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))


def _aligned(batches: Iterator[pa.RecordBatch], byte_path: str, piece_path: str) -> Iterator[pa.RecordBatch]:
    encoder = pair_encoder(byte_path, piece_path)
    for batch in batches:
        for piece in words.text_slices(batch.column(1), _SLICE_BYTES):
            ids, counts = encoder.encode(piece)
            there = covering_tokens(counts, [known[i] for known, i in zip(encoder.lengths, ids)])
            first = [np.repeat(np.cumsum(c) - c, own) for c, own in zip(counts[::-1], counts)]
            columns = [batch.column(0).slice(piece.first_row, piece.rows), *map(_lists, ids, counts)]
            columns += map(_lists, (t - f for t, f in zip(there, first)), counts)
            yield pa.record_batch(columns, ["doc_id", "a_ids", "b_ids", "a_to_b", "b_to_a"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """doc_id and, for every text, both sides' ids (a_ids of the byte-level tokenizer, b_ids of
    the other) with a_to_b and b_to_a: for each token, the number of the other side's token
    that covers its start.

    A space is put before each text, on both sides. Texts that are null or empty, or whose
    tokens' bytes differ from the text on either side, have no tokens. Repeated rows are
    aligned each; other columns are ignored.
    """
    kinds = ", ".join(f"{c} array<int>" for c in ("a_ids", "b_ids", "a_to_b", "b_to_a"))
    return _texts(docs).mapInArrow(lambda b: _aligned(b, byte_path, piece_path), f"doc_id long, {kinds}")


def overlapping_tokens(aligned: DataFrame) -> DataFrame:
    """(doc_id, a, b): every two tokens, by number in their document, that share a byte."""
    pair = lambda a, b: F.struct(a.cast("int").alias("a"), b.cast("int").alias("b"))
    forth = F.transform("a_to_b", lambda b, i: pair(i, b))
    back = F.transform("b_to_a", lambda a, i: pair(a, i))
    return aligned.select("doc_id", F.explode(F.array_union(forth, back)).alias("pair")).select("doc_id", "pair.*")


def _links_of(ids: list[np.ndarray], sizes: list[np.ndarray], document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, a << 32 | b, times) for the tokens that meet in the groups of each document.

    A large group, such as a long line of dashes, has few different tokens; they are counted
    first, so that its pairs do not grow with the square of its length.
    """
    many = sizes[0] * sizes[1]
    starts = [np.cumsum(s) - s for s in sizes]
    spread = int(ids[1].max(initial=0)) + 1
    span = (int(ids[0].max(initial=0)) + 1) * spread
    small = np.flatnonzero(many <= _LARGE_GROUP)
    group = np.repeat(small, many[small])
    at = np.arange(len(group)) - np.repeat(np.cumsum(many[small]) - many[small], many[small])
    row, column = np.divmod(at, sizes[1][group])
    keys = [document[group] * span + ids[0][starts[0][group] + row] * spread + ids[1][starts[1][group] + column]]
    more = []
    for g in np.flatnonzero(many > _LARGE_GROUP).tolist():
        (a, n_a), (b, n_b) = (np.unique(i[s[g] : s[g] + n[g]], return_counts=True) for i, s, n in zip(ids, starts, sizes))
        keys.append((document[g] * span + a[:, None] * spread + b).ravel())
        more.append((keys[-1], (n_a[:, None] * n_b).ravel() - 1))
    found, times = np.unique(np.concatenate(keys), return_counts=True)
    for key, count in more:
        times[np.searchsorted(found, key)] += count
    owner, pair = np.divmod(found, span)
    a, b = np.divmod(pair, spread)
    return owner, a << 32 | b, times


@cache
def _digits(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers below ``count`` in decimal, in cells of fixed size, and their lengths."""
    written = np.array([str(i) for i in range(count)], f"S{_CELL}")
    return written.view(np.uint8).reshape(-1, _CELL), np.char.str_len(written)


def _written(ids: list[np.ndarray], sizes: list[np.ndarray], groups: np.ndarray) -> list[bytes]:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``; ``groups`` counts them by document."""
    total = sum(map(len, ids))
    cells, width = np.zeros((total, _CELL), np.uint8), np.zeros(total + 1, np.int64)
    ends = [np.cumsum(s) for s in sizes]
    before = [np.repeat(ends[1] - sizes[1], sizes[0]), np.repeat(ends[0], sizes[1])]
    for own, end, shift, stop in zip(ids, ends, before, b"|;"):
        digits, length = _digits(1 << int(own.max(initial=1)).bit_length())
        at = np.arange(len(own)) + shift
        cells[at], width[at + 1] = digits[own], length[own] + 1
        cells[at, -1] = ord(",")
        cells[at[end - 1], -1] = stop
    last = np.concatenate([[0], ends[0] + ends[1]])[np.concatenate([[0], np.cumsum(groups)])]
    raw = cells[cells != 0].tobytes()
    place = np.cumsum(width)[last].tolist()
    return [raw[s : max(e - 1, s)] for s, e in zip(place[:-1], place[1:])]


_LINKED = (
    "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "links array<int>, times array<long>, pairs array<long>, documents array<long>"
)


def _link_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group each document's tokens and list its links, as numbers of pairs.

    Documents come in chunks with one list of distinct pairs, and of how many documents have
    each. The first row of a chunk carries the list.
    """
    chunk = TaskContext.get().partitionId() << 32
    names = [field.split()[0] for field in _LINKED.split(", ")]
    for batch in batches:
        tokens = np.cumsum(batch.column(1).value_lengths().to_numpy() + batch.column(2).value_lengths().to_numpy())
        start = 0
        while start < batch.num_rows:
            done = tokens[start - 1] if start else 0
            end = max(int(np.searchsorted(tokens, done + _CHUNK_TOKENS, "right")), start + 1)
            part = batch.slice(start, end - start)
            counts = [c.value_lengths().to_numpy().astype(np.int64) for c in part.columns[1:3]]
            ids = [c.flatten().to_numpy().astype(np.int64) for c in part.columns[1:3]]
            first = [np.repeat(np.cumsum(c) - c, own) for c, own in zip(counts[::-1], counts)]
            there = [c.flatten().to_numpy() + f for c, f in zip(part.columns[3:5], first)]
            # Two tokens that cover each other's start begin at the same byte.
            opens = [one[other] == np.arange(len(other)) for one, other in (there[::-1], there)]
            sizes = [np.diff(np.append(np.flatnonzero(o), len(o))) for o in opens]
            document = np.repeat(np.arange(part.num_rows), counts[0])[opens[0]]
            groups = np.bincount(document, minlength=part.num_rows)
            owner, pair, times = _links_of(ids, sizes, document)
            pairs = np.unique(pair)
            number = np.searchsorted(pairs, pair)
            ends = pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)), pa.int32())
            digests = [hashlib.sha256(w).hexdigest() if w else "" for w in _written(ids, sizes, groups)]
            once = pa.array(np.minimum(np.arange(part.num_rows + 1), 1) * len(pairs), pa.int32())
            held = np.bincount(number, minlength=len(pairs))
            columns = [
                pa.array(np.full(part.num_rows, chunk)), part.column(0), *map(pa.array, counts), pa.array(groups.astype(np.int64)),
                pa.array(np.bincount(owner, times, part.num_rows).astype(np.int64)), pa.array(digests, pa.string()),
                pa.ListArray.from_arrays(ends, pa.array(number, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(times)),
                pa.ListArray.from_arrays(once, pa.array(pairs)), pa.ListArray.from_arrays(once, pa.array(held, pa.int64())),
            ]
            yield pa.record_batch(columns, names)
            chunk, start = chunk + 1, end


def _sum_links(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts over the links of each document of a chunk."""
    order = np.argsort(pairs.column("number").to_numpy())
    count, best = (pairs.column(c).to_numpy()[order] for c in ("count", "best"))
    links, times = (documents.column(c).combine_chunks() for c in ("links", "times"))
    number, times = links.flatten().to_numpy(), times.flatten().to_numpy()
    ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
    totals = [np.concatenate([[0], np.cumsum(x)])[ends] for x in (times * best[number], times * count[number])]
    kept = documents.drop_columns(["chunk", "links", "times"])
    for name, total in zip(("n_best", "count_sum"), totals):
        kept = kept.append_column(name, pa.array(np.diff(total), pa.int64()))
    return kept


def link_statistics(spark: SparkSession, docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """For each document, aligned as by ``align_tokens``: its tokens, groups and links, and how
    common its links are in the corpus.

    A link is an occurrence of two tokens, one of each side, in one group. The count of a pair
    of ids is the number of documents that link it. count_sum adds the counts of a document's
    links, and n_best counts the links than which their a id has no more common one.
    groups_sha256 is the checksum of the groups' ids, empty without tokens.
    """
    # Tokens take far more room than texts, so they are linked in the task that makes them.
    link = lambda batches: _link_documents(_aligned(batches, byte_path, piece_path))
    linked = materialize(spark, _texts(docs).mapInArrow(link, _LINKED), "token-links")
    listed = linked.where("size(pairs) > 0").select("chunk", F.posexplode(F.arrays_zip("pairs", "documents")).alias("number", "p"))
    listed = listed.select("chunk", "number", F.col("p.pairs").alias("pair"), F.col("p.documents").alias("documents"))
    counts = listed.groupBy("pair").agg(F.sum("documents").alias("count"))
    # One side's ids are few, so the counterparts of an id are a group of bounded size.
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = materialize(spark, counts.withColumn("best", (F.col("count") == most).cast("int")), "token-pairs")
    priced = listed.join(counts, "pair").select(F.col("chunk").alias("chunk"), "number", "count", "best")
    documents = linked.drop("pairs", "documents")
    without = documents.where("n_links = 0").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", *[F.lit(0).cast("long").alias(c) for c in ("n_best", "count_sum")])
    grouped = documents.where("n_links > 0").groupBy("chunk").cogroup(priced.groupBy("chunk"))
    return grouped.applyInArrow(_sum_links, without.schema).union(without)


def aligned_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token alignment of all documents, summed up by document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    paths = [tokenizer_path(tokenizers, name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)]
    found = link_statistics(spark, docs, *paths)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
