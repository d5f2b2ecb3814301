"""Token alignment against whole texts encoded at once and compared token by token, on
texts made up for the test."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from climate_spells.llm import token_alignment, words
from climate_spells.llm.token_alignment import align_tokens, link_statistics, overlapping_tokens, pair_encoder
from climate_spells.llm.tokens import tokenizer_path

SCHEMA = "doc_id long, text string, a_ids int, n string"
CHARACTERS = [*"aaeinorstTHé ß  ..,'\"-0193\n\t\r", " ", " ", " ", " ", "　", "”", "日", "本", "語", "я", "ж", "𝄞", "\x1c", "́"]


@pytest.fixture(scope="module")
def paths():
    return [tokenizer_path(name=name) for name in (token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_VOCABULARY)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = np.random.default_rng(3)
    made = ["".join(rng.choice(CHARACTERS, rng.integers(1, 60))) for _ in range(400)]
    return [
        None, "", " ", "  two  spaces ", "the end", "the end", "it's <|endoftext|> plain <s>", "a ▁ b", "x" + "-" * 3001 + "=" * 500,
        "a" + " " * 2000 + "b", "<0x41>", "word " * 3000, *made,
    ]


def _whole(encoder, text: str | None) -> list[list[int]]:
    """Both sides' ids of the whole text, or none if their bytes differ from it."""
    if not text:
        return [[], []]
    byte_side, piece_side = encoder.sides
    ids = [byte_side.tokenizer.encode(" " + text, add_special_tokens=False).ids, piece_side.processor.encode(text)]
    same = all(b"".join(side.pieces[i] for i in own) == (" " + text).encode() for side, own in zip(encoder.sides, ids))
    return ids if same else [[], []]


def _expected(encoder, texts):
    groups, overlaps = [], []
    for text in texts:
        spans = []
        for side, ids in zip(encoder.sides, _whole(encoder, text)):
            ends = np.cumsum([len(side.pieces[i]) for i in ids]).tolist()
            spans.append([(s, e, i) for s, e, i in zip([0, *ends], ends, ids)])
        a, b = spans
        shared = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        cut = lambda side: [[i for _, e, i in side if low < e <= high] for low, high in zip([0, *shared], shared)]
        groups.append(list(zip(cut(a), cut(b))))
        overlaps.append({(x, y) for x, (s, e, _) in enumerate(a) for y, (t, u, _) in enumerate(b) if s < u and t < e} if len(a) < 300 else None)
    return groups, overlaps


def test_parts_encode_as_whole_texts(paths, texts):
    encoder = pair_encoder(*paths)
    for _ in range(2):  # the second time from memory
        (ids, counts), at = encoder.encode(next(words.text_slices(pa.array(texts)))), [0, 0]
        for row, text in enumerate(texts):
            found = [i[s : s + c[row]].tolist() for i, s, c in zip(ids, at, counts)]
            assert found == _whole(encoder, text), repr(text)
            at = [s + c[row] for s, c in zip(at, counts)]


@pytest.mark.parametrize("chunk", [token_alignment._CHUNK_TOKENS, 300])
def test_groups_links_and_counts(spark, monkeypatch, paths, texts, chunk):
    monkeypatch.setattr(token_alignment, "_CHUNK_TOKENS", chunk)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA).repartition(3)
    groups, overlaps = _expected(pair_encoder(*paths), texts)
    links = [Counter((x, y) for a, b in doc for x in a for y in b) for doc in groups]
    held = Counter(pair for doc in links for pair in doc)
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    expected = []
    for i, (doc, own) in enumerate(zip(groups, links)):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in doc)
        expected.append((
            i, sum(len(a) for a, _ in doc), sum(len(b) for _, b in doc), len(doc), own.total(), hashlib.sha256(text.encode()).hexdigest() if text else "",
            sum(n for pair, n in own.items() if held[pair] == best[pair[0]]), sum(n * held[pair] for pair, n in own.items()),
        ))
    assert sorted(map(tuple, link_statistics(spark, docs, *paths).collect())) == expected
    found = defaultdict(set)
    for row in overlapping_tokens(align_tokens(docs, *paths)).collect():
        found[row.doc_id].add((row.a, row.b))
    assert all(found[i] == pairs for i, pairs in enumerate(overlaps) if pairs is not None)


def test_empty_table(spark, paths):
    docs = spark.createDataFrame([], SCHEMA)
    assert link_statistics(spark, docs, *paths).count() == 0
