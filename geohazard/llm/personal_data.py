"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Exact patterns find the usual notations.  A semi-Markov conditional random
field adds others: numbers broken over two lines, phone numbers without a
plus, addresses written as "name at host dot org".  It looks at stretches of
digits or address parts that no pattern has claimed.  Every run of up to
LONGEST parts is a candidate segment with features of its whole span, and
dynamic programming chooses boundaries and kinds of all segments jointly."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geohazard.llm import text as tx

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
OUTSIDE = 4
LONGEST = 6         # parts of a segment

# Possessive repeats and starts at the edge of a run keep the search linear;
# the matches are those of the plain patterns.
_LOCAL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_HERE, _EMAIL = re.compile(_LOCAL), re.compile(r"(?<![A-Za-z0-9._%+-])" + _LOCAL)
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the usual notations, in that order.  A match that
    fails its check is passed over as a whole."""
    spans = []
    if "@" in text:
        at = 0
        while m := _EMAIL_HERE.match(text, at) or _EMAIL.search(text, at):
            spans.append((m.start(), EMAIL, m.end()))
            at = m.end()
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m.group().split(".")):
                spans.append((m.start(), IP, m.end()))
        for m in _CARD.finditer(text):
            digits = _NOT_DIGITS.sub("", m.group())
            if len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), CARD, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= len(_NOT_DIGITS.sub("", m.group())) <= 15:
                    spans.append((m.start(), PHONE, m.end()))
    return sorted(spans)


# Stretches that may hold other notations, and their parts.
_NUMBERS = re.compile(r"[0-9](?:[\s()./-]{0,4}[0-9]){6,}+")
_GROUP = re.compile(r"[0-9]+")
_AT = re.compile(r"\s?@\s?|\s?[\[({]\s?at\s?[\])}]\s?|\sat\s")
_BRACKET = re.compile(r"at\s?[\])}]")
_NINES = str.maketrans("012345678", "9" * 9)
_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_%+-]*(?:(?:\.|\sdot\s)[A-Za-z0-9_%+-]+)?\Z")
_LABEL = re.compile(r"[A-Za-z0-9-]+")
_DOT = re.compile(r"\s?\.\s?|\s?[\[({]\s?dot\s?[\])}]\s?|\sdot\s")
_WORD_BEFORE = re.compile(r"([^\W\d_]+)[\s:.(#]*\Z")


@dataclass
class Stretch:
    """The parts of a stretch and the segments that may cover them: first
    part, part after the last, kind, features, and place in the text."""
    parts: int
    segments: list[tuple[int, int, int, tuple, int, int]] = field(default_factory=list)


def _side(text: str, at: int) -> str:
    c = text[at] if 0 <= at < len(text) else " "
    return "a" if c.isalpha() else "9" if c.isdigit() else " " if c.isspace() else c


@lru_cache(maxsize=1 << 16)
def _number_features(shape: str, zero: bool, check: bool | None, small: bool, around: str, word: str, alone: bool) -> list[tuple[int, tuple]]:
    """The kinds that a run of digit groups may have, with its features.
    ``shape`` has a 9 for every digit; ``check`` tells whether a long number's
    check digit is right, and ``small`` whether no group exceeds 255."""
    groups = _GROUP.findall(shape)
    gaps = _GROUP.sub("", shape)
    marks = "".join(sorted(set(gaps.replace("\n", "|").replace("\r", "|"))))
    n = sum(map(len, groups))
    common = (f"edges {around}", f"all {alone}", f"marks {marks}", f"word {word}", f"sizes {[len(g) for g in groups]}", f"digits {n}",
              f"begins {zero if shape[0] == '9' else shape[0]}")
    kinds = []
    if n <= 15:
        kinds.append((PHONE, common))
    if check is not None:
        kinds.append((CARD, (*common, f"check {check}", f"check {check} {around}")))
    if len(groups) == 4 and small:
        kinds.append((IP, (*common, f"dots {gaps.count('.')}")))
    return kinds


def _number_stretch(text: str, start: int, end: int) -> Stretch:
    groups = [m.span() for m in _GROUP.finditer(text, start, end)]
    stretch = Stretch(len(groups))
    for i, (first, _) in enumerate(groups):
        n, word = 0, None
        for j in range(i, min(i + LONGEST, len(groups))):
            b = groups[j][1]
            n += b - groups[j][0]
            if n > 19:
                break
            if n < 7:
                continue
            if word is None:
                a = first
                while a > 0 and text[a - 1] in "+(" and first - a < 2:
                    a -= 1
                word = _WORD_BEFORE.search(text, max(0, a - 16), a)
                word = word.group(1).lower() if word else ""
            body = text[a:b]
            check = luhn(_NOT_DIGITS.sub("", body)) if n >= 14 else None
            small = j == i + 3 and all(y - x < 4 and int(text[x:y]) < 256 for x, y in groups[i:j + 1])
            around = _side(text, a - 1) + _side(text, b)
            for kind, features in _number_features(body.translate(_NINES), body[0] == "0", check, small, around, word, i == 0 and j + 1 == len(groups)):
                stretch.segments.append((i, j + 1, kind, features, a, b))
    return stretch


def _address_stretch(text: str, at: re.Match) -> Stretch | None:
    name = _NAME.search(text, max(0, at.start() - 64), at.start())
    label = _LABEL.match(text, at.end())
    if not name or not label:
        return None
    ends, dots = [], []
    while len(ends) < LONGEST - 2 and (dot := _DOT.match(text, label.end())) and (label := _LABEL.match(text, dot.end())):
        ends.append(label.end())
        dots.append(dot.group().strip() if dot.group().strip() in (".", "dot") else "[dot]")
    if not ends:
        return None
    sign = at.group().strip() if at.group().strip() in ("@", "at") else "[at]"
    stretch = Stretch(len(ends) + 2)
    for k, end in enumerate(ends):
        last = _LABEL.findall(text, at.end(), end)[-1]
        kinds = "".join(sorted(set(dots[:k + 1])))
        features = (f"signs {sign} {kinds}", f"last {last.isalpha() and 2 <= len(last) <= 4}", f"top {last.lower()[:5]}", f"labels {k + 2}",
                    f"open {text[at.start():end].count(chr(10))}", f"more {k + 1 < len(ends)}", f"after {_side(text, end)}")
        stretch.segments.append((0, k + 3, EMAIL, features, name.start(), end))
    return stretch


def stretches(text: str, spans: list[tuple[int, int, int]]):
    """Stretches of a text outside of the spans that patterns found."""
    addresses = "@" in text or "dot" in text or _BRACKET.search(text)
    if not addresses and not _DIGIT.search(text):
        return
    pieces, at = [], 0
    for start, _, end in spans:         # they may overlap
        if end > at:
            pieces += (text[at:start], "\0" * (end - max(at, start)))
            at = end
    text = "".join(pieces) + text[at:]
    for m in _NUMBERS.finditer(text):
        yield _number_stretch(text, *m.span())
    if addresses:
        for m in _AT.finditer(text):
            if stretch := _address_stretch(text, m):
                yield stretch


class SegmentModel:
    """Weights of span features per kind, and of neighbouring segments."""

    def __init__(self):
        self.weights: dict[tuple, float] = defaultdict(float)

    def score(self, kind: int, features: tuple) -> float:
        get = self.weights.get
        return sum(get((kind, f), 0.0) for f in features) + get((kind, ""), 0.0)

    def fixed(self) -> SegmentModel:
        """Remember scores from now on, as the weights stay."""
        self.score = lru_cache(maxsize=1 << 16)(self.score)
        return self

    def _arcs(self, stretch: Stretch) -> list[list[tuple]]:
        """Per end position: (start position, kind, score, segment)."""
        arcs = [[] for _ in range(stretch.parts + 1)]
        for t in range(1, stretch.parts + 1):
            arcs[t].append((t - 1, OUTSIDE, 0.0, None))
        for s in stretch.segments:
            arcs[s[1]].append((s[0], s[2], self.score(s[2], s[3]), s))
        return arcs

    def _step(self, before: int, kind: int) -> float:
        return self.weights.get(("next", before, kind), 0.0)

    def decode(self, stretch: Stretch) -> list[tuple[int, int, int]]:
        """(start, kind, end) of the segments of the best segmentation."""
        best: list[dict] = [{OUTSIDE: (0.0, None, None)}] + [{} for _ in range(stretch.parts)]
        for t, arcs in enumerate(self._arcs(stretch)):
            for start, kind, score, segment in arcs:
                value, before = max((v[0] + self._step(b, kind), b) for b, v in best[start].items())
                if kind not in best[t] or value + score > best[t][kind][0]:
                    best[t][kind] = (value + score, (start, before), segment)
        found, at = [], (stretch.parts, max(best[-1], key=lambda k: best[-1][k][0]))
        while at and at[0]:
            _, back, segment = best[at[0]][at[1]]
            if segment:
                found.append((segment[4], segment[2], segment[5]))
            at = back
        return found[::-1]

    def gradient(self, stretch: Stretch, truth: set) -> dict[tuple, float]:
        """Observed minus expected features, by forward-backward over all
        segmentations.  ``truth`` holds (start, kind, end)."""
        arcs = self._arcs(stretch)
        forward = [defaultdict(float) for _ in arcs]
        forward[0][OUTSIDE] = 1.0
        for t in range(1, len(arcs)):
            for start, kind, score, _ in arcs[t]:
                forward[t][kind] += math.exp(score) * sum(v * math.exp(self._step(b, kind)) for b, v in forward[start].items())
        backward = [defaultdict(float) for _ in arcs]
        backward[-1] = defaultdict(lambda: 1.0)
        total = sum(forward[-1].values())
        out: dict[tuple, float] = defaultdict(float)
        for t in range(len(arcs) - 1, 0, -1):
            for start, kind, score, segment in arcs[t]:
                later = math.exp(score) * backward[t][kind]
                for b, v in forward[start].items():
                    step = math.exp(self._step(b, kind))
                    if start:
                        backward[start][b] += step * later
                    p = v * step * later / total
                    out["next", b, kind] -= p
                    if segment:
                        for f in ("", *segment[3]):
                            out[kind, f] -= p
        before, t = OUTSIDE, 0
        right = {s[0]: s for s in stretch.segments if (s[4], s[2], s[5]) in truth}
        while t < stretch.parts:
            segment = right.get(t)
            kind = segment[2] if segment else OUTSIDE
            out["next", before, kind] += 1
            for f in ("", *segment[3]) if segment else ():
                out[kind, f] += 1
            before, t = kind, segment[1] if segment else t + 1
        return out


def examples(n: int = 1500, seed: int = 5) -> list[tuple[str, set]]:
    """Drawn texts with the spans in them: notations that the patterns miss,
    and numbers that are no personal data."""
    rng = random.Random(seed)
    digits = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8)))

    def card(valid: bool) -> str:
        while luhn(number := rng.choice("3456") + digits(15)) != valid:
            pass
        return number

    def broken(text: str) -> str:
        k = rng.randint(1, len(text) - 1)
        return text[:k] + rng.choice(["\n", "\n", "\n\n", "\r\n"]) + text[k:]

    def address() -> str:
        at, dot = rng.choice([(" at ", " dot "), (" at ", " dot "), ("[at]", "[dot]"), (" (at) ", " (dot) "), (" [at] ", "."), (" @ ", " . "), ("@\n", ".")])
        return f"{word()}{at}{word()}{dot}{rng.choice([word() + dot, ''])}{rng.choice(['com', 'org', 'net', 'de', 'fr', 'es'])}"

    phone = lambda: rng.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"0{digits(3)}/{digits(7)}",
                                broken(f"+1 ({digits(3)}) {digits(3)}-{digits(4)}"), f"00{digits(2)} {digits(3)} {digits(7)}"])
    pieces = lambda number, mark: mark.join(number[k:k + 4] for k in range(0, 16, 4))
    spaced = lambda: rng.choice([" . ", ".\n", ". "]).join(str(rng.randrange(256)) for _ in range(4))
    personal = [(PHONE, phone), (PHONE, lambda: phone()), (CARD, lambda: broken(card(True))), (CARD, lambda: pieces(card(True), rng.choice("./"))),
                (IP, spaced), (EMAIL, address), (EMAIL, address)]
    others = [lambda: f"20{digits(2)}-{rng.randint(10, 12)}-{rng.randint(10, 28)} {rng.randint(10, 23)}", lambda: card(False), lambda: broken(card(False)),
              lambda: f"{rng.randint(10, 28)}/{rng.randint(10, 12)}/20{digits(2)}", lambda: f"{digits(2)}.{digits(3)}.{digits(3)}",
              lambda: f"978-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}", lambda: " ".join(digits(rng.randint(1, 4)) for _ in range(rng.randint(4, 14))),
              lambda: digits(rng.randint(7, 25)), lambda: f"{digits(3)} {digits(3)} {digits(3)}", lambda: f"{digits(4)}-{digits(4)}", lambda: pieces(card(False), " "),
              lambda: "\n".join(digits(rng.randint(2, 6)) for _ in range(rng.randint(3, 8))), lambda: f"{word()}{digits(9)}{word()}",
              lambda: f"{digits(4)}-20{digits(2)} {digits(5)}", lambda: f"{word()} at {word()}. {word()}", lambda: f"@{word()}. {word()}",
              lambda: f"{word()} @ {word()}. {word().title()}", lambda: "1." + ".".join(digits(2) for _ in range(6))]
    out = []
    for _ in range(n):
        text, spans = word() + " ", set()
        for _ in range(rng.randint(1, 2)):
            kind, make = rng.choice(personal) if rng.random() < 0.4 else (None, rng.choice(others))
            body = make()
            if kind is not None:
                text += rng.choice(["", "", {PHONE: "tel ", CARD: "card ", IP: "host ", EMAIL: "mail "}[kind]])
                spans.add((len(text), kind, len(text) + len(body)))
            text += body + rng.choice([" ", " ", ", ", ". ", "\n"]) + word() + " "
        out.append((text, spans))
    return out


@lru_cache(maxsize=1)
def segment_model(epochs: int = 6, rate: float = 0.3) -> SegmentModel:
    """Fit on drawn examples; the same weights every time."""
    model, seen = SegmentModel(), defaultdict(lambda: 1e-6)
    drawn = [(s, truth) for text, truth in examples() for s in stretches(text, pattern_spans(text))]
    for _ in range(epochs):
        for stretch, truth in drawn:
            for key, g in model.gradient(stretch, truth).items():
                if abs(g) > 1e-4:
                    seen[key] += g * g
                    model.weights[key] += rate * g / math.sqrt(seen[key])
    model.weights = dict(model.weights)
    return model.fixed()


def find_spans(text: str, model: SegmentModel) -> tuple[list, list]:
    """(start, kind, end) of the spans that patterns find, and of those that
    the model adds outside of them."""
    base = pattern_spans(text)
    return base, [span for stretch in stretches(text, base) if stretch.segments for span in model.decode(stretch)]


SPANS = "array<struct<kind: string, start: int, end: int, added: boolean>>"


def personal_spans(docs: DataFrame) -> DataFrame:
    """doc_id and the personal data in every text, as ``spans``: kind, start
    and end (exclusive) in characters, and whether the model added it.

    Spans are sorted by start, then in the order of KINDS.  Patterns of
    different kinds may overlap; what the model adds overlaps no pattern's
    span.  A null or empty text has no spans; repeated rows are treated
    alike."""
    weights = segment_model().weights

    def run(batches):
        model = SegmentModel()
        model.weights = weights
        model.fixed()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                base, more = find_spans(text.as_py() or "", model)
                found = sorted([(*s, False) for s in base] + [(*s, True) for s in more])
                rows.append([{"kind": KINDS[k], "start": a, "end": b, "added": new} for a, k, b, new in found])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("added", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=["doc_id", "spans"])

    tx.bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id long, spans {SPANS}")
