"""The learned models judge each text by itself, and words keep apart that a
polynomial hash would confuse.  All texts are made up for the tests."""

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from geohazard.llm import codec, language_id, passages, quality_model, quality_rules
from geohazard.llm import text as tx

rng = random.Random(8)
WORDS = {"xx": ["kolo", "vida", "zemlo", "Öra"], "yy": ["thwip", "gresh", "fnord", "plumb"], "zz": ["aka", "oko", "iki"]}


def _text(n, k=None):
    return " ".join(rng.choice(WORDS[k or rng.choice(list(WORDS))]) for _ in range(n))


TEXTS = ["", "x", " ", "thwip", *(_text(n) for n in (1, 2, 3, 20, 21, 22, 25, 30, 60, 400)), *("y" * n for n in range(120, 132))]


def test_quality_of_a_text_does_not_depend_on_its_neighbours():
    net = quality_model.fit([(_text(30, k).encode(), k == "xx") for k in WORDS for _ in range(30)], epochs=3)
    texts = [t.encode() for t in TEXTS]
    alone = [net.scores([t])[0] for t in texts]
    assert net.scores(texts).tolist() == alone
    assert net.scores(texts[::-1])[::-1].tolist() == alone


def test_quality_network_equals_plain_loops():
    net = quality_model.fit([(_text(30, k).encode(), k == "xx") for k in WORDS for _ in range(30)], epochs=2)
    for text in (b"", TEXTS[7].encode(), TEXTS[12].encode(), b"y" * 127):
        size = quality_model.BLOCK
        n = (len(text) + quality_model.WIDTH) // size + 1
        data = text.ljust(size * n + 8, b"\0")
        response = [sum(net.filters[j, :, data[i + j]].astype(float) for j in range(quality_model.WIDTH)) for i in range(size * n)]
        blocks = [np.max(response[i * size:(i + 1) * size], axis=0) for i in range(n)]
        hidden = [np.maximum(np.maximum(b, blocks[min(i + 1, n - 1)]) @ net.w1 + net.b1, 0) for i, b in enumerate(blocks)]
        logit = np.concatenate([np.max(hidden, 0), np.mean(hidden, 0)]) @ net.w2 + net.b2[0]
        assert net.scores([text])[0] == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-4)


@pytest.fixture(scope="module")
def model():
    return language_id.fit([(_text(40, k), k) for k in WORDS for _ in range(20)], steps=30)


def test_language_of_a_text_does_not_depend_on_its_neighbours(model):
    alone = [model.shares(pa.array([t]))[0].tolist() for t in TEXTS]
    assert model.shares(pa.array(TEXTS)).tolist() == alone
    assert model.shares(pa.array(TEXTS[::-1]))[::-1].tolist() == alone


def test_word_probabilities_equal_enumeration(model):
    texts = pa.array([_text(5), _text(3)])
    found, first = model.label_words(texts)
    for row, text in enumerate(texts.to_pylist()):
        scores = model.emissions(*language_id.features(*tx.buffers(pa.array([text])))[:-1]).astype(float)
        total = np.zeros(scores.shape)
        for labels in itertools.product(range(len(WORDS)), repeat=len(scores)):
            weight = np.exp(sum(scores[i, k] for i, k in enumerate(labels)) + sum(model.transitions[a, b] for a, b in itertools.pairwise(labels)))
            total[np.arange(len(labels)), labels] += weight
        assert np.allclose(found[first[row]:first[row + 1]], total / total.sum(1, keepdims=True), atol=1e-4)


def test_long_texts_are_labelled_in_pieces(model, monkeypatch):
    texts = pa.array([_text(300), "", _text(7), _text(130)])
    whole, first = model.label_words(texts)
    monkeypatch.setattr(language_id, "PIECE", 50)
    pieces, again = model.label_words(texts)
    assert first.tolist() == again.tolist() and np.allclose(whole, pieces, atol=1e-4)


def test_words_that_polynomials_confuse_stay_apart(spark):
    twins = ["".join("ab"[(i.bit_count() + flip) % 2] for i in range(1024)) for flip in (0, 1)]
    data, offsets = tx.buffers(pa.array(twins))
    assert len(set(tx.word_hashes(data, *tx.word_spans(data, offsets)[:2]).tolist())) == 2
    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    flat, sizes = codec.codec(path).encode(data, offsets)
    library = Tokenizer.from_file(path)
    want = [library.encode(t, add_special_tokens=False).ids for t in twins]
    assert flat.tolist() == sum(want, []) and sizes.tolist() == list(map(len, want)) and want[0] != want[1]
    rest = _text(40)
    docs = spark.createDataFrame([(k, f"{t} {rest}") for k, t in enumerate(twins)], "doc_id long, text string")
    assert [r.n_removed for r in passages.remove_repeated_passages(docs, 41).collect()] == [0, 0]
    counts = quality_rules.judge(spark.createDataFrame([(1, f"{twins[0]} a b c d {twins[1]} a b c d")], "doc_id long, text string"),
                                 spark.createDataFrame([], "doc_id long, quality int")).first()
    assert counts.n_repeat_words == 0
