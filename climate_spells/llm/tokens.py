"""Token ids of whole texts, from a public tokenizer's file.

The BPE vocabulary used here drops white space and never merges across it, so the ids of
a text are the ids of its white-space separated parts in order. A corpus repeats most of
its parts, so each Python worker remembers the ids of the parts it has met in a table of
fixed size and asks the ``tokenizers`` library only for new ones.
"""

from __future__ import annotations

import os
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from climate_spells.llm import words

VOCABULARY = "word_bpe_49k.json"

_SLICE_BYTES = 1 << 19  # the arrays of a slice take many times its own size
_TABLE_BITS = 21
_POOL_IDS = 1 << 24
_LETTER = words.byte_class(bytes(range(97, 123)))
_APOSTROPHE, _BAR, _LESS = 39, 124, 60
_ASCII_MARK = words.byte_class(bytes(b for b in range(33, 127) if not chr(b).isalnum() and b != _APOSTROPHE))


# The byte-level alphabet of such vocabularies: a printable Latin-1 character stands for its
# own byte, and the other bytes take the characters from 256 on, in order.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


def tokenizer_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes slices of texts with one tokenizer file, remembering the parts of words."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(1 << _TABLE_BITS, np.uint64)
        self.starts = np.zeros(1 << _TABLE_BITS, np.int32)
        self.lengths = np.zeros(1 << _TABLE_BITS, np.int32)
        self.pool = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def _ids(self, part: bytes) -> list[int]:
        text = part.decode()
        if text.isalpha() and text.islower() and (part.isascii() or unicodedata.is_normalized("NFC", text)):
            # The normaliser and the splitter leave lower-case letters as they are.
            text = text if part.isascii() else part.decode("latin-1").translate(_BYTE_CHARACTERS)
            return [token.id for token in self.model.tokenize(text)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _remember(self, parts: list[list[int]]) -> np.ndarray:
        """Append ids to the pool; returns where each part starts."""
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        flat = np.fromiter((i for part in parts for i in part), np.uint32, int(sizes.sum()))
        while self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used : self.used + len(flat)] = flat
        starts = self.used + np.cumsum(sizes) - sizes
        self.used += len(flat)
        return starts

    def encode(self, piece: words.Slice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents of a slice, and the offsets of each document's ids."""
        data, offsets = piece.data, piece.offsets
        if len(data) > 1 and np.any((data[:-1] == _LESS) & (data[1:] == _BAR)):
            return self._encode_whole(piece)  # may hold the vocabulary's special tokens
        # A capital before a non-ASCII byte may combine with it, so it stays as it is.
        plain = np.ones(len(data), bool)
        plain[:-1] = data[1:] < 128
        low = np.where(plain, words.lower_ascii(data), data)
        member = ~words.WHITE_SPACE[low]
        starts, ends = words.runs(member, offsets)
        # Marks after a letter are parts of their own: "word," and "word" share a part.
        cut = np.flatnonzero(_LETTER[low[:-1]] & _ASCII_MARK[low[1:]]) + 1
        cut = cut[~np.isin(cut, offsets)] if len(cut) else cut
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
        hashes = words.hash_spans(low, starts, ends) | np.uint64(1)
        slots = (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        where, sizes = self.starts[slots].astype(np.int64), self.lengths[slots].astype(np.int64)
        missing = np.flatnonzero(self.keys[slots] != hashes)
        if len(missing):
            _, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            first = missing[first]
            raw = low.tobytes()
            ids = [self._ids(raw[s:e]) for s, e in zip(starts[first].tolist(), ends[first].tolist())]
            new_starts = self._remember(ids)
            new_sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            where[missing], sizes[missing] = new_starts[back], new_sizes[back]
            at = slots[first]
            self.keys[at], self.starts[at], self.lengths[at] = hashes[first], new_starts, new_sizes
            # Two new parts may share a slot; the last one written owns it, key and ids alike.
        total = np.concatenate([[0], np.cumsum(sizes)])
        out = self.pool[np.repeat(where - total[:-1], sizes) + np.arange(total[-1])]
        bounds = total[np.searchsorted(starts, offsets)]
        if self.used > _POOL_IDS:
            self._forget()
        return out, bounds

    def _encode_whole(self, piece: words.Slice) -> tuple[np.ndarray, np.ndarray]:
        raw = piece.data.tobytes()
        found = [
            self.tokenizer.encode(raw[s:e].decode(), add_special_tokens=False).ids
            for s, e in zip(piece.offsets[:-1].tolist(), piece.offsets[1:].tolist())
        ]
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)
        return np.fromiter((i for x in found for i in x), np.uint32, int(bounds[-1])), bounds


@cache
def encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker, which keeps what it remembers between tasks."""
    return TextEncoder(path)


def encode_column(column: pa.Array, path: str, end_id: int):
    """Yield for each document its row and its ids with ``end_id`` appended."""
    for piece in words.text_slices(column, _SLICE_BYTES):
        ids, bounds = encoder(path).encode(piece)
        with_end = np.insert(ids, bounds[1:], end_id).astype(np.uint32)
        bounds = bounds + np.arange(len(bounds))
        for i in range(piece.rows):
            yield piece.first_row + i, with_end[bounds[i] : bounds[i + 1]]
