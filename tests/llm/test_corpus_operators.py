"""The text-corpus operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from climate_spells.llm import ans, cutting_stock, decontamination, language, line_dedup, packing
from climate_spells.llm import personal_data, quality, simhash, substring_dedup, token_files, tokens, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, print int, score string, n string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: nulls, blanks, copies, near copies, long runs and non-ASCII letters."""
    rng = np.random.default_rng(5)
    parts = ["alpha", "béta", "gamma,", "Δelta", "e", "f.\n", "g\r\n", "the", "of", "\t\n", "zeta!", "x<|y", "12"]
    base = [" ".join(rng.choice(parts, 60)) for _ in range(5)]
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n ", 3: "a" * 700, 4: "ab " * 300, 5: "one"}
    for i in range(6, 90):
        cuts = [base[rng.integers(5)][rng.integers(100) :][: rng.integers(20, 400)] for _ in range(rng.integers(1, 5))]
        found[i] = "".join(cuts) if i % 3 else base[i % 5]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, "s", 1, "clash", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_tokens_survive_the_files_in_document_order(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    path = tokens.tokenizer_path()
    token_files.write_token_files(spark, docs, path, str(tmp_path / "t"), block_ids=500)
    tokenizer, start = Tokenizer.from_file(path), 0
    for row in token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect():
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_blocks_decode_from_any_checkpoint_and_show_damage():
    ids = np.random.default_rng(1).zipf(1.4, 9000).astype(np.uint32) % 5000
    table = ans.build_table(*np.unique(ids, return_counts=True))
    block = ans.encode(ids, table, lanes=64, every=16)
    assert (ans.decode(block, table) == ids).all()
    assert (ans.decode(block, table, 2, 4) == ids[2 * 1024 : 4 * 1024]).all()
    with pytest.raises(ValueError):
        ans.decode(block[:-1] + bytes([block[-1] ^ 1]), table)


def test_packed_pieces_cover_every_document_and_fit(spark, docs, texts):
    pieces = packing.pack_documents(spark, docs, tokens.tokenizer_path(), capacity=128, width=4).toPandas()
    for _, own in pieces.sort_values("start").groupby("doc_id"):
        assert (own.start == own.length.cumsum() - own.length).all() and own.length.sum() == own.doc_tokens.iloc[0]
    assert set(pieces.doc_id) == set(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 128


def test_the_pipeline_returns_the_tokens_of_its_sequences(spark, docs, texts):
    from tokenizers import Tokenizer

    tokenizer, found = Tokenizer.from_file(tokens.tokenizer_path()), {}
    for row in corpus_pipeline.pack_sequences(spark, docs, "").orderBy("start").collect():
        found.setdefault(row.doc_id, []).extend(row.ids)
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for i, t in texts.items()}


def test_cutting_stock_meets_the_demand():
    sizes, demand = np.array([3, 5, 7, 10]), np.array([40, 31, 22, 9])
    plan = cutting_stock.solve(sizes, demand, 10)
    assert (sum(p * n for p, n in plan) == demand).all() and all(p @ sizes <= 10 for p, _ in plan)


@pytest.mark.parametrize("block_bytes", [1 << 20, 30])
def test_test_passages_are_found_word_for_word(spark, docs, texts, block_bytes):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [("a", texts[9][:200]), ("b", "the of"), ("c", None), ("d", "!"), ("a", "ALPHA e"), (None, "the")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows: dict[tuple, set] = {}
    for item, text in items:
        found = word.findall(_lower(text))
        for k in range(max(len(found) - 9, 1 if found else 0)):
            windows.setdefault(tuple(found[k : k + 10]), set()).add(item)
    for row in decontamination.find_test_passages(spark, docs, benchmark, block_bytes=block_bytes).collect():
        own, hit, by = word.findall(_lower(texts[row.doc_id])), set(), set()
        for window, holders in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    by |= holders
        assert row.n_words == len(own) and row["items"] == sorted(by - {None})
        assert {k for a, b in zip(row.hit_from, row.hit_to) for k in range(a, b)} == hit


def test_substrings_that_repeat_are_removed(spark, docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    counts: dict[bytes, int] = {}
    for text in data.values():
        for k in range(len(text) - 199):
            counts[text[k : k + 200]] = counts.get(text[k : k + 200], 0) + 1
    for row in substring_dedup.dedup_substrings(spark, docs).collect():
        text = data[row.doc_id]
        gone = {j for k in range(len(text) - 199) if counts[text[k : k + 200]] > 1 for j in range(k, k + 200)}
        assert row.n_removed == len(gone) and row.kept == bytes(b for j, b in enumerate(text) if j not in gone)


@pytest.mark.parametrize("least", [4, 25])
def test_later_copies_of_line_runs_go(spark, docs, texts, least):
    first, gone = set(), {}
    for i, text in sorted(texts.items()):
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        gone[i] = set()
        for a in range(len(lines)):
            runs = {b: tuple(lines[a:b]) for b in range(a + 1, len(lines) + 1) if sum(map(len, lines[a:b])) >= least}
            gone[i] |= {k for b, run in runs.items() if run in first for k in range(a, b)}
            first |= set(runs.values())
    found = line_dedup.dedup_lines(spark, docs, least)
    assert set(docs.columns) < set(found.columns)
    assert {r.doc_id: r.n_removed for r in found.collect()} == {i: len(x) for i, x in gone.items()}


def test_copied_lines_go_to_the_end_of_the_run(spark):
    run = ["a" * 60, "b" * 80, "c" * 12, "d" * 9]
    texts = [run, run, ["new", *run, "e" * 50], [*run[1:3], "f", "g"]]
    rows = [(i, "\n".join(lines)) for i, lines in enumerate(texts)]
    found = line_dedup.dedup_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {0: rows[0][1], 1: "", 2: "new\n" + "e" * 50, 3: "f\ng"}


def test_near_duplicates_reach_every_linked_fingerprint(spark, docs, texts):
    prints = {}
    for i, text in texts.items():
        words = WORD.findall(_lower(text))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    component = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            component[i] = min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    found = simhash.near_duplicates(spark, docs, anchor_rows=3).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}


def test_golay_anchors_bring_close_fingerprints_together():
    rng = np.random.default_rng(2)
    one = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    other = one.copy()
    for _ in range(4):
        other ^= np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)
    sides = []
    for prints in (one, other):
        row, anchor, nearest = simhash.anchors(prints)
        sides.append(({*zip(row.tolist(), anchor.tolist())}, {*zip(row[nearest].tolist(), anchor[nearest].tolist())}))
    met = {r for r, _ in (sides[0][0] & sides[1][1]) | (sides[0][1] & sides[1][0])}
    assert met == set(range(300))


def test_statistics_and_verdicts(spark, docs, texts):
    found = {r.doc_id: r for r in quality.quality_verdicts(spark, docs).collect()}
    assert set(found) == set(texts)
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        repeated = {j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(k, k + 5)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert not (found[i].base_failed and found[i].kept)


def test_personal_data_is_found_where_it_stands(spark):
    # Invented addresses, numbers and keys.
    text = "é a@b.co%x@y.org 10.0.0.256 10.0.0.7, +1 (202) 555-0101, 4111-1111-1111-1111 password=ab12cd34ef56ab12cd"
    rows = [(i, text if i else None) for i in range(20)] + [(50, "version 3.0 and 7 days"), (51, "1" * 5000 + "x" * 5000)]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    spans = {k: [text[s.start : s.end] for s in found[1][k]] for k in ("email", "ip", "card", "phone", "secret")}
    assert spans == {
        "email": ["a@b.co", "%x@y.org"], "ip": ["10.0.0.7"], "card": ["4111-1111-1111-1111"],
        "phone": ["+1 (202) 555-0101"], "secret": ["ab12cd34ef56ab12cd"],
    }
    assert not any(found[i][k] for i in (0, 50) for k in spans)
    assert not any(found[51][k] for k in ("email", "ip", "card", "phone"))


def test_classifiers_learn_from_one_half_and_judge_the_other(spark):
    # Invented words stand for two languages and for insults.
    rng = np.random.default_rng(3)
    stock = {"xx": ["kala", "mito", "suna", "peko"], "yy": ["grund", "stolz", "wracht", "blemf"]}
    rows = []
    for i in range(400):
        lang, bad = ("xx", "yy")[i % 2], i % 5 == 0
        rows.append((i, " ".join([*rng.choice(stock[lang], 30), *["vilenog"] * (3 * bad)]), lang, int(bad)))
    rows += [(1000, None, "xx", 0), (1001, "12 !", "yy", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = language.train(table.where("doc_id % 3 = 0"))
    said = {r.doc_id: r.lang_pred for r in language.identify(spark, table, model).collect()}
    assert all(said[i] == lang for i, _, lang, _ in rows[:-2]) and said[1000] == said[1001] == "und"
    index = toxicity.learn(spark, table, table.where("doc_id % 3 = 0").select("doc_id", "toxic"))
    scores = {r.doc_id: r.predicted for r in toxicity.score_toxicity(spark, table, index).collect()}
    assert all(scores[i] == bad for i, _, _, bad in rows)


def test_pruned_search_finds_the_nearest_examples():
    # Made-up words, some in most texts and some in few; vectors are built word by word.
    rng = np.random.default_rng(4)
    stock = ["".join(chr(97 + int(d)) for d in f"{k:03}") for k in range(900)]
    texts = [" ".join(stock[k] for k in np.minimum(rng.zipf(1.3, 30), 900) - 1) for _ in range(700)]
    toxic, idf = rng.integers(0, 2, 700), {}
    hashes, text = toxicity.text_words(next(toxicity.words.text_slices(pa.array(texts))))
    terms = np.unique(hashes)
    held = [set(t.split()) for t in texts]
    for word in set().union(*held):
        have = np.array([word in h for h in held])
        gap, share = have[toxic == 1].mean() - have[toxic == 0].mean(), have.mean()
        idf[word] = np.log(701 / have.sum()), gap**2 / max(share * (1 - share), 1 / 701)
    names = [*idf]
    vectors = np.array([[np.log1p(t.split().count(w)) * idf[w][0] * idf[w][1] for w in names] for t in texts])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    counted = toxicity.count_terms(hashes, text, terms)
    weights = np.log(701 / np.bincount(counted.term))
    index = toxicity.build_index(np.arange(700), toxic, counted, terms, weights, {0: 1.0, 1: 1.0})
    assert 0 < len(index.vectors) < len(index.terms)
    own = toxicity.count_terms(hashes[text < 50], text[text < 50], index.terms)
    best, which = toxicity.nearest(toxicity.weigh(own, index.weights, 50), 50, index, 5)
    cosines = vectors[:50] @ vectors.T
    assert np.allclose(best, -np.sort(-cosines, axis=1)[:, :5], atol=1e-3)
    assert np.allclose(best, np.take_along_axis(cosines, index.ids[which], axis=1), atol=1e-3)


def test_empty_tables_give_empty_results(spark, docs):
    none, benchmark = docs.limit(0), spark.createDataFrame([], "item_id string, text string")
    path = tokens.tokenizer_path()
    model = language.train(none)
    results = [
        packing.pack_documents(spark, none, path), line_dedup.dedup_lines(spark, none), simhash.near_duplicates(spark, none),
        substring_dedup.dedup_substrings(spark, none), decontamination.find_test_passages(spark, none, benchmark),
        quality.quality_verdicts(spark, none), personal_data.find_personal_data(spark, none), language.identify(spark, none, model),
        toxicity.score_toxicity(spark, none, toxicity.learn(spark, none, none.select("doc_id", F.lit(1).alias("toxic")))),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_substrings_of_documents_without_an_id_or_with_the_same_id(spark):
    passage = "".join(chr(97 + i * i % 23) + str(i) for i in range(90))
    texts = [(None, passage), (None, "x" + passage + "y"), (4, "first " + passage), (4, "short"), (5, "z" * 150), (5, "z" * 150)]
    found = substring_dedup.dedup_substrings(spark, spark.createDataFrame(texts, "doc_id long, text string"))
    kept = sorted((r.doc_id or 0, bytes(r.kept)) for r in found.collect())
    assert kept == sorted([(0, b""), (0, b"xy"), (4, b"first "), (4, b"short"), (5, b"z" * 150), (5, b"z" * 150)])


def test_rows_that_share_an_id_or_have_none_lose_only_copied_lines(spark):
    line, other = "a copied line " * 4, "a line of its own " * 4
    texts = [(7, line), (7, f"{line}\n{other}"), (None, f"{line}\nshort"), (None, None), (8, other), (9, "x" * 22 + ("\n" + "x" * 22) * 2)]
    found = line_dedup.dedup_lines(spark, spark.createDataFrame(texts, "doc_id long, text string").coalesce(1))
    kept = sorted((r.doc_id or 0, r.text or "") for r in found.collect())
    # Either row of id 7 may count as the first.
    assert kept[:2] == [(0, ""), (0, "short")] and kept[4:] == [(8, ""), (9, "x" * 22)]
    assert kept[2:4] in ([(7, line), (7, other)], [(7, ""), (7, f"{line}\n{other}")])


def test_exact_copies_under_one_id_lose_their_lines_but_once(spark):
    text = "\n".join(["a line that is copied " * 2, "short"])
    rows = [(3, text, k) for k in range(5)] + [(None, None, 5), (None, None, 6)]
    found = line_dedup.dedup_lines(spark, spark.createDataFrame(rows, "doc_id long, text string, n int"))
    assert sorted(r.text or "" for r in found.collect()) == [""] * 6 + [text]
    assert sorted(r.n for r in found.collect()) == list(range(7))


@pytest.fixture
def corpus(spark, tmp_path):
    """A folder of made-up tables; two insults stand for toxic words."""
    plain = [" ".join(f"w{i * 37 + k * k}" for k in range(40)) for i in range(60)]
    labelled = [(i, t + " vilenog brasket" * (i % 4 == 0), int(i % 4 == 0)) for i, t in enumerate(plain)]
    schema = "doc_id long, text string, toxic int"
    spark.createDataFrame(labelled, schema).select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(None, plain[50])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(labelled, schema).select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path), plain


def test_stages_judge_rows_with_shared_or_missing_ids_one_by_one(spark, corpus):
    folder, plain = corpus
    stages = dict(corpus_pipeline.STAGES)
    learnt = spark.read.parquet(f"{folder}/documents.parquet").collect()
    bad = "vilenog brasket " * 3
    rows = [(r.doc_id, r.text, "s") for r in learnt] + [(1, bad, "x"), (None, bad, "x"), (None, "clean words", "x")]
    left = stages["toxicity"](spark, spark.createDataFrame(rows, "doc_id long, text string, score string"), folder)
    assert left.columns == ["doc_id", "text", "score"]
    assert {r.text for r in left.collect()} == {plain[i] for i in range(60) if i % 4} | {"clean words"}
    rows = [(1, plain[1]), (1, plain[2]), (1, plain[1]), (None, plain[2]), (None, plain[3]), (2, None)]
    left = stages["near_duplicates"](spark, spark.createDataFrame(rows, "doc_id long, text string"), folder)
    assert sorted(r.text or "" for r in left.collect()) == sorted(["", plain[1], plain[2], plain[3]])
    rows = [(1, plain[1]), (1, "so " + plain[50]), (None, plain[50]), (None, plain[3]), (2, None)]
    left = stages["decontamination"](spark, spark.createDataFrame(rows, "doc_id long, text string"), folder)
    assert sorted(r.text or "" for r in left.collect()) == sorted(["", plain[1], plain[3]])


def test_the_whole_pipeline_packs_what_the_stages_keep(spark, corpus):
    folder, plain = corpus
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed == {i for i in range(60) if i % 4 and i != 50}
