"""The corpus operators against brute force on small, partly odd tables.  All
texts are made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geohazard.llm import (codec, fingerprints, language_id, packing, passages, quality_model, quality_rules, token_counts,
                           vector_search, warc)

rng = random.Random(3)
VOCABULARY = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(300)]


def _text(n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


BASE, SHARED = _text(200), _text(60)
TEXTS = [None, "", "  \n\t ", "one", BASE, BASE, BASE + " tail", _text(50) + "\n" + SHARED + "\n" + _text(30), SHARED,
         _text(20) + " " + SHARED, "a b c " * 100, "x" * 3000, _text(4000), "Été <|endoftext|> ÀÇ 12 don't stop", *map(_text, range(5, 120, 9))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "mine") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(3)


def _words(i):
    return (TEXTS[i] or "").encode().split()


def test_near_duplicates_match_brute_force(docs):
    prints = []
    for i in range(len(TEXTS)):
        w = [x.lower() for x in _words(i)]
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[k:k + 4]), 42) for k in range(max(1, len(w) - 3))] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    root = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a in root[:]:
            for b in range(len(TEXTS)):
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: r for r in fingerprints.near_duplicates(docs).collect()}
    assert [got[i].fingerprint for i in range(len(TEXTS))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(TEXTS))] == root


def test_large_groups_are_compared_in_chunks(spark):
    near = [p ^ (1 << a) ^ (1 << b) for p in (0, 0x5555555555) for a in range(0, 40, 3) for b in range(a + 1, 40, 5)]
    links = fingerprints.fingerprint_links(spark.createDataFrame([(p,) for p in set(near)], "print long"), 4, group_rows=20)
    from geohazard.operators.components import components
    assert components(links).select("root").distinct().count() == 2


def test_links_found_in_steps_join_all_groups():
    for seed in range(8):
        prints = np.unique(np.random.default_rng(seed).integers(0, 1 << 13, 700).astype(np.uint64))
        near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 1
        links = fingerprints.links_within(np.zeros(len(prints), np.int64), prints, 1, step=4)
        found = np.eye(len(prints), dtype=bool)
        found[tuple(np.searchsorted(prints, x) for x in links)] = True
        reach = []
        for graph in (near, found | found.T):
            label, old = np.arange(len(prints)), None
            while not np.array_equal(label, old):
                old, label = label, np.where(graph, label[None], len(prints)).min(1)
            reach.append(label.tolist())
        assert reach[0] == reach[1]


def test_rows_without_or_with_repeated_ids(spark):
    shared, other = _text(60), _text(40)
    rows = [(7, other + " " + shared), (7, "short text"), (None, _text(10) + " " + shared), (None, None), (8, shared), (8, shared),
            (None, _text(45)), (7, "")]
    odd = spark.createDataFrame([(i, t, "mine", k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, _kept string, n int")
    cut = {r.n: r for r in passages.cut_documents(odd).collect()}
    assert [cut[k].doc_id for k in range(8)] == [i for i, _ in rows]
    assert cut[0].text.split() == other.split() and len(cut[2].text.split()) == 10 and cut[3].text is None
    assert cut[4].text == cut[5].text == "" and (cut[1].text, cut[6].text) == ("short text", rows[6][1])
    kept = fingerprints.distinct_documents(odd)
    assert kept.columns == odd.columns and kept.where("n in (4, 5)").count() == 1 and kept.where("n = 6").count() == 1
    pages = spark.createDataFrame([(None, "u", "<html>" * 50), (3, "u", "<html>" * 50), (None, None, None)], "page_id long, url string, html string")
    records = warc.archive_pages(pages).select("record_type", "record_id", "refers_to").collect()
    assert sorted(map(tuple, records), key=str) == [("response", "urn:page:3", None), ("response", "urn:page:unknown", None),
                                                    ("revisit", "urn:page:unknown", "urn:page:3")]


def test_empty_tables(spark, docs):
    none = docs.limit(0).withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for found in (fingerprints.near_duplicates(none), fingerprints.distinct_documents(none), passages.cut_documents(none),
                  packing.packed_pieces(none), codec.encode_decode(none), token_counts.token_counts(none),
                  quality_rules.judge(none, labels), quality_model.score_documents(none, labels), language_id.predict_languages(none)):
        assert found.isEmpty()


def test_chains_become_one_component(spark):
    from geohazard.operators.components import components
    got = components(spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (7, 7)], "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {i: 0 for i in range(41)} | {50: 50, 51: 50}


@pytest.mark.parametrize("window", [35, 8])
def test_repeated_passages_match_brute_force(docs, window):
    count = Counter(tuple(_words(i)[k:k + window]) for i in range(len(TEXTS)) for k in range(len(_words(i)) - window + 1))
    for r in passages.remove_repeated_passages(docs, window).collect():
        words = _words(r.doc_id)
        gone = {k + j for k in range(len(words) - window + 1) if count[tuple(words[k:k + window])] > 1 for j in range(window)}
        assert (r.text or "").encode().split() == [w for k, w in enumerate(words) if k not in gone]
        assert (r.n_words, r.n_removed) == (len(words), len(gone))
    assert passages.cut_documents(docs).columns == docs.columns


def test_tokens_match_the_library(docs):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [t or "" for t in TEXTS]
    lower, whole = (Tokenizer.from_file(f"{folder}/{f}.json") for f in ("word_bpe_49k", "byte_bpe_50k"))
    ids = [e.ids for e in lower.encode_batch(texts, add_special_tokens=False)]
    for r in codec.encode_decode(docs).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.doc_id]
        assert r.decoded == lower.decode(ids[r.doc_id], skip_special_tokens=False)
    for r in token_counts.token_counts(docs).collect():
        assert r.n_tokens == len(whole.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert r.n_bytes == len(texts[r.doc_id].encode())
    pieces = packing.packed_pieces(docs, 256)
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    filled = Counter()
    for r in rows:
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
        assert np.frombuffer(r.ids, "<u4").tolist() == (ids[r.doc_id] + [1])[r.start:r.start + r.length]
    assert sum(filled.values()) == sum(len(i) + 1 for i in ids)
    assert sorted(filled.values())[1:] == [256] * (len(filled) - 1)
    assert {len(r.ids) for r in packing.sequences(pieces, 256).collect()} == {1024}


def test_quality_is_learned_and_rules_count(spark, docs):
    good = [(i, _text(80), i % 3 > 0) for i in range(240)]
    table = spark.createDataFrame([(i, t if ok else " ".join(w + "%%%" for w in t.split())) for i, t, ok in good], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(ok)) for i, _, ok in good], "doc_id long, quality int")
    scored = {r.doc_id: r for r in quality_model.score_documents(table, labels).collect()}
    assert sum(scored[i].predicted == ok for i, _, ok in good if scored[i].held_out) >= 0.9 * sum(r.held_out for r in scored.values())
    kept = {r.doc_id: r.kept for r in quality_rules.judge(table, labels).collect()}
    assert sum(kept[i] == ok for i, _, ok in good) >= 228
    none = labels.where("false")
    assert quality_model.score_documents(docs, none).where("score between 0 and 1").count() == len(TEXTS)
    for r in quality_rules.judge(docs, none).collect():
        words = _words(r.doc_id)
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        again = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(len(w.decode()) for w in words), len(again))


def test_trusted_documents_are_counted_alike_with_and_without_a_broadcast(spark, docs, monkeypatch):
    trusted = spark.range(4, 9).withColumnRenamed("id", "doc_id")
    small = sorted(quality_rules.ngram_counts(docs, trusted, 10).collect())
    monkeypatch.setattr(quality_rules, "BROADCAST_IDS", 0)
    assert sorted(quality_rules.ngram_counts(docs, trusted, 10).collect()) == small
    assert 0 < sum(r.target for r in small) < sum(r.raw for r in small)


def test_languages_and_switches():
    import pyarrow as pa
    words = {"xx": ["kolo", "vida", "zemlo"], "yy": ["thwip", "gresh", "fnord"]}
    samples = [(" ".join(rng.choices(words[k], k=60)), k) for k in words for _ in range(20)]
    model = language_id.fit(samples, steps=40)
    labels, first = model.label_words(pa.array(["kolo vida zemlo kolo thwip gresh fnord thwip", None, ""]))
    assert [model.languages[k] for k in labels.argmax(1)] == ["xx"] * 4 + ["yy"] * 4 and first.tolist() == [0, 8, 8, 8]


def test_top_scores_match_brute_force(spark):
    state = np.random.default_rng(1)
    rows = [(i, state.normal(0, 0.3, 12).round(1).tolist()) for i in range(300)] + [(300, None), (301, [float("nan")] * 12), (302, [None] * 12)]
    got = vector_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 7)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.array([np.floor(64 * np.array(v, np.float32).astype(float)) for _, v in rows[:300]])
    for q in range(0, 300, 20):
        want = sorted(((int(whole[q] @ whole[i]), i) for i in range(300) if i != q), key=lambda x: (-x[0], x[1]))[:7]
        assert found[q] == [(i, s) for s, i in want]


@pytest.mark.parametrize("spread, most", [(0.0, 0.5), (3.0, 0.1)])
def test_bounds_rule_out_pairs_but_no_result(spread, most):
    """Over several blocks of candidates, with and without clusters."""
    state = np.random.default_rng(2)
    centres = state.normal(0, spread, (40, 64))
    whole = np.floor(8 * (centres[state.integers(0, 40, 9000)] + state.normal(0, 1, (9000, 64)))).astype(np.int64)
    ids = state.permutation(9000).astype(np.int64)
    best = vector_search.Best(ids[:200], whole[:200], 20)
    for at in range(0, 9000, vector_search.BLOCK):
        best.add(ids[at:at + vector_search.BLOCK], whole[at:at + vector_search.BLOCK])
    scores = whole[:200] @ whole.T
    scores[np.arange(200), np.arange(200)] = -1 << 40
    order = np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :20]
    assert (best.rows[1].reshape(200, 20) == ids[order]).all()
    assert (best.rows[2].reshape(200, 20) == np.take_along_axis(scores, order, 1)).all()
    assert best.multiplied < most * scores.size


def test_archives_round_trip(spark):
    page = "<html>" + "word " * 40
    pages = spark.createDataFrame([(5, "u5", page), (2, None, page), (3, "u3", None), (4, "u\r\n4", "é\r\n\r\nx" * 50), (9, "u9", "short"), (8, "u8", "short")],
                                  "page_id long, url string, html string")
    records = warc.archive_pages(pages)
    got = {r.record_id: r for r in records.collect()}
    assert got["urn:page:5"].refers_to == "urn:page:2" and got["urn:page:5"].payload is None
    assert got["urn:page:5"].payload_bytes == len(page) and got["urn:page:2"].payload.decode() == page
    assert got["urn:page:4"].payload.decode() == "é\r\n\r\nx" * 50 and got["urn:page:3"].payload_bytes == 0
    assert [r.record_id for r in records.where("record_type = 'revisit'").collect()] == ["urn:page:5"]
    assert records.select("record_id").count() == 6
    revisits = warc.archive_pages(pages, record_type="revisit")
    assert [r.record_id for r in revisits.collect()] == ["urn:page:5"]
    assert warc.archive_pages(pages, uri_prefix="u").count() == 5
    headers = warc.archive_pages(pages, payloads=False)
    assert sorted(headers.collect()) == sorted(records.drop("payload").collect())
