"""Periodic runs and source divergence against brute force on small, partly
odd tables.  All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from geohazard.llm import divergence, jobs, periodic

rng = random.Random(5)


def brute_runs(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, q, e) for (s, e), q in found.items())


def _sequence(kind, n):
    if kind == "few letters":
        return [rng.randrange(2) for _ in range(n)]
    if kind == "blocks":
        out = []
        while len(out) < n:
            out += [rng.randrange(4) for _ in range(rng.randint(1, 20))] * rng.randint(1, 5)
        return out[:n]
    a, b = [0], [0, 1]      # Fibonacci words hold very many runs
    while len(b) < n + 40:
        a, b = b, b + a
    return b[n % 40:][:n]


@pytest.mark.parametrize("kind", ["few letters", "blocks", "fibonacci"])
def test_runs_match_brute_force(kind):
    for n in [*range(30), *range(30, 260, 7)] * 2:
        words = _sequence(kind, n)
        assert [(s, q, e) for s, e, q in zip(*map(np.ndarray.tolist, periodic.find_runs(np.array(words, np.int64))))] == brute_runs(words)


def test_documents_lose_repeats_of_a_period(spark):
    texts = [None, "", " \n", "one", "a b c " * 9, "x " * 11, "x\ty\n" * 6 + " tail ", "a b c " * 9, "é " * 5000 + "end",
             " ".join(map(str, _sequence("blocks", 400))), "head " + "w" * 3000 + " z" * 40]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(2)
    full = {r.doc_id: r for r in periodic.collapse_runs(docs).collect()}
    digests = {r.doc_id: r for r in jobs.periodic_runs(docs).collect()}
    assert len(full) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = brute_runs(words)
        gone = {k for s, q, e in runs for k in range(s + q, e)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert [tuple(r) for r in full[i].runs] == [(s, e - s, q) for s, q, e in runs]
        assert (full[i].text, full[i].n_words) == (kept, len(words))
        best = min(((s - e, s, q) for s, q, e in runs), default=None)
        want = (best[1], -best[0], best[2], -1000 * best[0] // best[2]) if best else (None,) * 4
        r = digests[i]
        assert (r.n_runs, (r.start, r.length, r.period, r.exponent_milli)) == (len(runs), want)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{e - s},{q}\n" for s, q, e in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert periodic.collapse_runs(docs.limit(0)).isEmpty()


def brute_divergence(rows, least):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, docs = {}, {}
    for text, lang, source in rows:
        found = Counter(t.translate(lower) for t in term.findall(text or ""))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(found)
        docs.setdefault(lang or "", Counter()).update(found.keys())
    out = set()
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // total for t in kept}

        p = {s: shares(c) for s, c in sources.items()}
        whole = shares(sum(sources.values(), Counter()))
        far = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(sum(far(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(far(p[s][t], whole[t]), t) for t in kept if sources[s][t] and p[s][t] > whole[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, 10)):
                for rank, (value, item) in enumerate(sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most], 1):
                    out.add((lang, s, part, item, value, rank))
    return out


def test_divergence_matches_brute_force(spark, monkeypatch):
    words = ["The", "the", "été", "ÉTÉ", "x1y", "don't", "z", "ñu", "日本", *("w" + chr(97 + k) for k in range(14))]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "é", None])) for _ in range(150)]
    rows += [(None, "en", "silent"), ("one two", "rare", "a"), (None, "rare", "b"), ("tie", "", ""), ("the " * 4000, "en", "a")] + rows[:5]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string").repartition(5)
    got = divergence.source_divergence(docs).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_divergence(rows, 10)
    monkeypatch.setattr(divergence, "HELD", 5)
    assert set(map(tuple, divergence.source_divergence(docs, 3).collect())) == brute_divergence(rows, 3)
    assert divergence.source_divergence(docs.limit(0)).isEmpty()


def test_long_texts_are_cut_between_terms(monkeypatch):
    text = b" ".join(rng.choice([b"alpha", b"beta!gamma", b"x" * 50]) for _ in range(300))
    whole = divergence.terms(text)
    for stride in (7, 64, 1000):
        monkeypatch.setattr(divergence, "STRIDE", stride)
        assert divergence.terms(text) == whole


def test_frequencies_stay_exact_beyond_64_bits():
    count, total = np.array([8 * 10 ** 14, 3, 10 ** 15]), 10 ** 15
    assert divergence.billionths(count, total).tolist() == [1 + 10 ** 9 * int(c) // total for c in count]
