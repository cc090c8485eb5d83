"""Personal data against the plain patterns and drawn examples.  All names,
addresses and numbers are made up for the tests."""

import hashlib
import itertools
import math
import random
import re

import pytest

from geohazard.llm import jobs
from geohazard.llm import personal_data as pii

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    spans = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m.group() if c.isdigit()]
            doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            if (kind == 0 or kind == 1 and all(int(p) < 256 for p in m.group().split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and doubled % 10 == 0 or kind == 3 and 10 <= len(digits) <= 15):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def test_patterns_match_plain_search():
    rng = random.Random(4)
    parts = ["a", "b.c", "_", "@", "@x.y", ".", "-", " ", "+", "1", "12", "300", "0007", "4111 1111 1111 1111", "4111-1111", "(", ")", "é", "\n",
             "+1 (555) 010-9999", "10.0.0.1", "9" * 13, "a@b.c_x@d.e"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert pii.pattern_spans(text) == plain_spans(text), text


def test_other_notations_are_added():
    model = pii.segment_model()
    found = missed = wrong = 0
    for text, truth in pii.examples(500, seed=77):
        base, more = pii.find_spans(text, model)
        truth = {s for s in truth if not any(a < s[2] and s[0] < b for a, _, b in base)}
        found, missed, wrong = found + len(truth & set(more)), missed + len(truth - set(more)), wrong + len(set(more) - truth)
    assert found > 200 and missed + wrong < 0.05 * found
    for text in ("From 1914 to 1918 and 1939 to 1945.", "See you at noon. Then we go.", "12 345 678 people in 1,204 towns", "x = 908038b7daaf91e7301"):
        assert pii.find_spans(text, model) == ([], [])


def test_decoding_and_gradient_equal_enumeration():
    model = pii.segment_model()
    for text in ("tel 030/1234567 555-010-2222 x", "1.2. 3.4 (555) 010-9999 12", "ann at mail dot example dot org"):
        stretch, = pii.stretches(text, [])
        ways = []

        def cover(at, chosen):
            if at == stretch.parts:
                ways.append(chosen)
                return
            cover(at + 1, [*chosen, None])
            for s in stretch.segments:
                if s[0] == at:
                    cover(s[1], [*chosen, s])

        cover(0, [])
        kinds = [[s[2] if s else pii.OUTSIDE for s in way] for way in ways]
        scores = [sum(model.score(s[2], s[3]) for s in way if s) + sum(model._step(a, b) for a, b in itertools.pairwise([pii.OUTSIDE, *k]))
                  for way, k in zip(ways, kinds)]
        best = ways[scores.index(max(scores))]
        assert model.decode(stretch) == [(s[4], s[2], s[5]) for s in best if s]
        total = sum(map(math.exp, scores))
        got = model.gradient(stretch, set())
        for kind in range(4):
            expected = sum(math.exp(v) / total * k.count(kind) for v, k in zip(scores, kinds))
            assert got.get((kind, ""), 0) == pytest.approx(-expected, abs=1e-6)


def test_spans_of_documents(spark):
    texts = [None, "", "no data", "ünder ann.b@mail.example.org, 10.1.2.3 and +1 (555) 010-9999", "x" * 5000 + " 4111 1111 1111 1111",
             "call (555) 010-\n9999 now", "call (555) 010-\n9999 now", "1 " * 3000]
    docs = spark.createDataFrame([(i, t, "mine", 1) for i, t in enumerate(texts)], "doc_id long, text string, spans string, start int").repartition(3)
    digests = pii.personal_spans(docs)
    rows = {r.doc_id: r for r in digests.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        exact = [(s.start, pii.KINDS.index(s.kind), s.end) for s in rows[i].spans if not s.added]
        assert exact == plain_spans(text or "")
    assert [(s.kind, texts[5][s.start:s.end], s.added) for s in rows[5].spans] == [("phone", "(555) 010-\n9999", True)]
    assert rows[5].spans == rows[6].spans and pii.personal_spans(docs.limit(0)).isEmpty()


def test_digests_of_a_table(spark, tmp_path):
    text = "ann@example.org 10.1.2.3 tel 555-010-2222"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    one, two = jobs.personal_data_job(spark, str(tmp_path)).orderBy("doc_id").collect()
    base = "email:0:15,ip:16:24"
    assert (one.n_email, one.n_ip, one.n_card, one.n_phone, one.spans) == (1, 1, 0, 0, base + ",phone:29:41")
    assert one.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert two.spans == "" and two.base_sha256 == hashlib.sha256(b"").hexdigest()
