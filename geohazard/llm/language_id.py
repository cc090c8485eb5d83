"""Language identification with a linear-chain conditional random field.

Every word gets a label, so text that switches languages is labelled piece by
piece.  A word's score for each language adds up weights of its byte
trigrams, its affixes and the word itself (all hashed); learned transition
weights tie neighbouring words, and forward-backward gives each word's
probabilities.  A document's language is the one with most of them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geohazard.llm import text as tx
from geohazard.llm.training import held_out, labelled_texts

BITS = 16
PIECE, CONTEXT = 4096, 64       # words
UNKNOWN = "und"
# ASCII letters in lower case, white space as one kind of space
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[tx.SPACE] = 32
LETTER = np.isin(PLAIN, np.arange(97, 123))


def _bucket(code: np.ndarray) -> np.ndarray:
    return ((code.astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.int64)


def features(data: np.ndarray, offsets: np.ndarray):
    """Hashed features of every word: trigrams by byte position with each
    word's range of them, and four features per word (prefix, suffix,
    lexicon entry, one for all).  Also the rows' first words."""
    starts, ends, first = tx.word_spans(data, offsets)
    plain = np.full(len(data) + 1, 32, np.uint32)
    plain[:-1] = PLAIN[data]
    # position i is the trigram round byte i; texts have white space round them
    before, after = np.roll(plain, 1)[:-1], plain[1:].copy()
    filled = np.diff(offsets) > 0
    before[offsets[:-1][filled]] = after[offsets[1:][filled] - 1] = 32
    trigrams = _bucket(before | plain[:-1] << 8 | after << 16)
    at = lambda where: np.where((where >= starts) & (where < ends), plain[np.minimum(where, len(data))], 32).astype(np.uint32)
    prefix = _bucket(at(starts) | at(starts + 1) << 8 | at(starts + 2) << 16 | np.uint32(1 << 24))
    suffix = _bucket(at(ends - 1) | at(ends - 2) << 8 | at(ends - 3) << 16 | np.uint32(2 << 24))
    lexicon = (tx.word_hashes(PLAIN[data], starts, ends) >> np.uint64(64 - BITS)).astype(np.int64)
    return trigrams, starts, ends, np.stack([prefix, suffix, lexicon, np.zeros_like(prefix)]), first


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray         # (languages, 2 ** BITS)
    transitions: np.ndarray     # (languages, languages), from a word to the next

    def emissions(self, trigrams, starts, ends, others) -> np.ndarray:
        """Every word's score for each language."""
        out = np.empty((len(starts), len(self.languages)), np.float32)
        if len(starts):
            bounds = np.stack([starts, ends], 1).ravel()
            for k, w in enumerate(self.weights):
                values = np.append(w[trigrams], np.float32(0))
                out[:, k] = np.add.reduceat(values, bounds)[::2] + w[others].sum(0)
        return out

    def probabilities(self, scores: np.ndarray, lengths: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
        """Forward-backward over all sequences at once: the probability of
        every label for every word.  ``pairs``, if given, receives the sums
        of the probabilities of neighbouring labels."""
        grow = np.exp(scores - scores.max(1, keepdims=True, initial=-np.inf)).astype(np.float32)
        step = np.exp(self.transitions - self.transitions.max()).astype(np.float32)
        order = np.argsort(-lengths, kind="stable")
        begin = (np.cumsum(lengths) - lengths)[order]
        # how many sequences have a word at each place
        active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
        forward = np.empty_like(grow)
        state = None
        for t, n in enumerate(active.tolist()):
            at = begin[:n] + t
            state = grow[at] if state is None else tx.row_products(state[:n], step) * grow[at]
            state /= state.sum(1, keepdims=True)
            forward[at] = state
        after = np.ones((0, grow.shape[1]), np.float32)
        for t in range(len(active) - 1, -1, -1):
            at = begin[:active[t]] + t
            if m := len(after):
                reach = grow[at[:m] + 1] * after
                if pairs is not None:
                    joint = forward[at[:m], :, None] * step * reach[:, None, :]
                    pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
                after = tx.row_products(reach, step.T)
                after /= after.sum(1, keepdims=True)
            after = np.concatenate([after, np.ones((len(at) - m, grow.shape[1]), np.float32)])
            both = forward[at] * after
            forward[at] = both / both.sum(1, keepdims=True)
        return forward

    def in_pieces(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """``probabilities`` of texts of any length.  Texts of more than PIECE
        words are labelled in pieces of PIECE words, each seen with CONTEXT
        more words on both sides, so no step waits for one long text."""
        pieces = np.maximum(1, -(-lengths // PIECE))
        text = np.repeat(np.arange(len(lengths)), pieces)
        first = np.cumsum(lengths) - lengths
        low = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE
        seen_from = np.maximum(low - CONTEXT, 0)
        seen = np.minimum(low + PIECE + CONTEXT, lengths[text]) - seen_from
        if len(text) == len(lengths):
            return self.probabilities(scores, lengths)
        at = np.repeat(first[text] + seen_from - (np.cumsum(seen) - seen), seen) + np.arange(seen.sum())
        place = at - np.repeat(first[text] + low, seen)
        return self.probabilities(scores[at], seen)[(place >= 0) & (place < PIECE)]

    def label_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The probabilities of all words' languages, and the texts' first
        words among them."""
        scores, counts = [np.zeros((0, len(self.languages)), np.float32)], [np.zeros(0, np.int64)]
        for _, _, data, offsets in tx.slices(texts, 2 << 20):
            *found, first = features(data, offsets)
            scores.append(self.emissions(*found))
            counts.append(np.diff(first))
        counts = np.concatenate(counts)
        return self.in_pieces(np.concatenate(scores), counts), np.concatenate([[0], np.cumsum(counts)])

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Each text's mean word probabilities; zeros without words."""
        labels, first = self.label_words(texts)
        words = np.diff(first)
        out = np.zeros((len(words), labels.shape[1]))
        if len(labels):
            out[words > 0] = np.add.reduceat(labels, first[:-1][words > 0], axis=0, dtype=np.float64)
        return out / np.maximum(words, 1)[:, None]


def mixed_sequences(texts: list[list[list[bytes]]], n: int, rng: np.random.Generator, words: int = 40):
    """``n`` training sequences with one language per word, from the split
    texts of each language.  Half of them switch languages, since single
    documents would teach no transitions."""
    sequences, labels = [], []
    for _ in range(n):
        row, tags = [], []
        for _ in range(1 + int(rng.integers(0, 2)) * int(rng.integers(1, 4))):
            k = int(rng.integers(len(texts)))
            document = texts[k][int(rng.integers(len(texts[k])))]
            at = int(rng.integers(0, max(1, len(document) - words + 1)))
            part = document[at:at + int(rng.integers(1, words))]
            row += part
            tags += [k] * len(part)
        sequences.append(b" ".join(row).decode())
        labels += tags
    return sequences, np.array(labels, np.int64)


def fit(samples: list[tuple[str, str]], steps: int = 150, batch: int = 48, rate: float = 0.1, seed: int = 11) -> LanguageModel:
    """Train on (text, language) pairs by gradient ascent on the labels'
    likelihood, with a step size of its own for each weight."""
    split = {}
    for text, language in samples:
        if words := text.encode().split():
            split.setdefault(language, []).append(words)
    languages = sorted(split) or [UNKNOWN]
    model = LanguageModel(languages, np.zeros((len(languages), 1 << BITS), np.float32),
                          np.zeros((len(languages), len(languages)), np.float32))
    if len(languages) == 1:
        return model
    rng = np.random.default_rng(seed)
    seen_w, seen_t = np.full_like(model.weights, 1e-3), np.full_like(model.transitions, 1.0)
    for _ in range(steps):
        texts, labels = mixed_sequences([split[k] for k in languages], batch, rng)
        data, offsets = tx.buffers(pa.array(texts))
        trigrams, starts, ends, others, first = features(data, offsets)
        lengths = np.diff(first)
        expected = np.zeros_like(model.transitions)
        found = model.probabilities(model.emissions(trigrams, starts, ends, others), lengths, expected)
        inside = np.ones(len(labels) - 1, bool)
        inside[first[1:-1] - 1] = False
        observed = np.bincount((labels[:-1] * len(languages) + labels[1:])[inside], minlength=expected.size).reshape(expected.shape)
        missing = -found
        missing[np.arange(len(labels)), labels] += 1
        word = np.repeat(np.arange(len(starts)), ends - starts)
        used = trigrams[np.repeat(starts - (np.cumsum(ends - starts) - (ends - starts)), ends - starts) + np.arange(len(word))]
        for k in range(len(languages)):
            g = np.bincount(used, missing[word, k], 1 << BITS)
            for kind in others:
                g += np.bincount(kind, missing[:, k], 1 << BITS)
            seen_w[k] += g * g
            model.weights[k] += rate * g / np.sqrt(seen_w[k])
        g = observed - expected
        seen_t += g * g
        model.transitions += rate * g / np.sqrt(seen_t)
    return model


def language_model(docs: DataFrame, train_docs: int = 3000) -> LanguageModel:
    """Fit on at most ``train_docs`` documents with a language, none held
    out."""
    return fit(labelled_texts(docs, docs, "lang", train_docs))


def predict_languages(docs: DataFrame, train_docs: int = 3000) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document.

    Learns from doc_id, text and lang of documents that are not held out;
    predictions depend on the text alone.  lang_pred is a learned language
    and score the share of the text's words that it takes.  Null texts and
    texts without a letter get ``und`` and score 0.  Ties go to the language
    that is first in the alphabet; repeated rows are labelled alike."""
    model = language_model(docs, train_docs)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for row, end, data, offsets in tx.slices(texts, 12 << 20):
            part = texts.slice(row, end - row)
            shares = model.shares(part)
            lettered = np.diff(np.concatenate([[0], np.cumsum(LETTER[data])])[offsets]) > 0
            for i in np.flatnonzero(~lettered):
                lettered[i] = any(map(str.isalpha, part[int(i)].as_py() or ""))
            best = shares.argmax(1)
            names += [model.languages[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), lettered.tolist())]
            scores.append(np.where(lettered, np.minimum(shares.max(1), 1), 0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))],
                                          names=["lang_pred", "score"])

    tx.bound_batches(docs.sparkSession)
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), predict("text").alias("p"))
    return found.select("doc_id", held_out().alias("held_out"), "p.lang_pred", "p.score")
