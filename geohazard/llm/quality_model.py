"""A small convolutional network that scores the quality of whole texts.

Learned filters slide over the text's bytes.  Their responses are max-pooled
over overlapping chunks that cover the whole document, a hidden layer reads
each chunk, and the strongest and the mean hidden values of all chunks are
combined into one probability.  Training and scoring are plain NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geohazard.llm import text as tx
from geohazard.llm.training import held_out, labelled_texts

WIDTH = 4           # bytes that a filter sees
BLOCK = 128         # a chunk is two neighbouring blocks
THRESHOLD = 0.7


def padded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts filled up with zero bytes to whole blocks, and the number of
    blocks of each.  At least ``WIDTH`` zeros end a text."""
    blocks = np.array([(len(t) + WIDTH) // BLOCK + 1 for t in texts], np.int64)
    data = b"".join(t.ljust(BLOCK * n, b"\0") for t, n in zip(texts, blocks.tolist()))
    return np.frombuffer(data + b"\0" * WIDTH, np.uint8), blocks


@dataclass
class QualityNet:
    filters: np.ndarray     # (WIDTH, filters, 256)
    w1: np.ndarray          # (filters, hidden)
    b1: np.ndarray
    w2: np.ndarray          # (2 * hidden,)
    b2: np.ndarray

    @classmethod
    def new(cls, filters: int = 12, hidden: int = 12, seed: int = 7) -> QualityNet:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
        return cls(draw(WIDTH, filters, 256) * 0.5, draw(filters, hidden) / np.sqrt(filters).astype(np.float32),
                   np.zeros(hidden, np.float32), draw(2 * hidden) * 0.1, np.full(1, 1.0, np.float32))

    def _documents(self, pooled: np.ndarray, blocks: np.ndarray):
        """The layers above the pooled blocks: (blocks, filters) -> logits."""
        first = np.cumsum(blocks) - blocks
        mate = np.minimum(np.arange(len(pooled)) + 1, np.repeat(first + blocks - 1, blocks))
        takes_mate = pooled[mate] > pooled
        chunk = np.where(takes_mate, pooled[mate], pooled)
        hidden = np.maximum(tx.row_products(chunk, self.w1) + self.b1, 0)
        top = np.maximum.reduceat(hidden, first, axis=0)
        mean = np.add.reduceat(hidden, first, axis=0) / blocks[:, None]
        logit = tx.row_products(np.concatenate([top, mean], 1), self.w2[:, None])[:, 0] + self.b2[0]
        return logit, (first, mate, takes_mate, chunk, hidden, top, mean)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability of good quality of each text."""
        if not texts:
            return np.zeros(0)
        data, blocks = padded(texts)
        pair = data[:-1].astype(np.intp) | data[1:].astype(np.intp) << 8
        n = int(blocks.sum()) * BLOCK
        later = pair[2:n + 2].copy()
        # a window that reaches the next text sees zeros in its place
        for back in range(1, WIDTH):
            pair[np.cumsum(blocks) * BLOCK - back] = later[np.cumsum(blocks) * BLOCK - back] = 0
        pooled = np.empty((n // BLOCK, self.filters.shape[1]), np.float32)
        for f in range(pooled.shape[1]):
            a = (self.filters[1, f][:, None] + self.filters[0, f][None]).ravel()
            b = (self.filters[3, f][:, None] + self.filters[2, f][None]).ravel()
            for at in range(0, n, 1 << 16):     # stays in the processor's cache
                end = min(n, at + (1 << 16))
                response = a.take(pair[at:end])
                response += b.take(later[at:end])
                pooled[at // BLOCK:end // BLOCK, f] = response.reshape(-1, BLOCK).max(1)
        return 1 / (1 + np.exp(-self._documents(pooled, blocks)[0].astype(np.float64)))

    def gradients(self, data: np.ndarray, blocks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss for one batch."""
        n = int(blocks.sum()) * BLOCK
        n_filters = self.filters.shape[1]
        pooled = np.empty((n // BLOCK, n_filters), np.float32)
        peak = np.empty((n // BLOCK, n_filters), np.int64)
        at = np.stack([data[j:n + j] for j in range(WIDTH)])
        for back in range(1, WIDTH):
            at[back:, np.cumsum(blocks) * BLOCK - back] = 0
        for f in range(n_filters):
            response = sum(self.filters[j, f].take(at[j]) for j in range(WIDTH)).reshape(-1, BLOCK)
            best = response.argmax(1)
            pooled[:, f] = response[np.arange(len(best)), best]
            peak[:, f] = best + np.arange(len(best)) * BLOCK
        logit, (first, mate, takes_mate, chunk, hidden, top, mean) = self._documents(pooled, blocks)
        d_logit = ((1 / (1 + np.exp(-logit)) - labels) / len(labels)).astype(np.float32)
        d_w2 = np.concatenate([top, mean], 1).T @ d_logit
        h = len(self.b1)
        doc = np.repeat(np.arange(len(blocks)), blocks)
        d_hidden = d_logit[doc, None] * self.w2[h:] / blocks[doc, None]
        strongest = hidden == top[doc]
        d_hidden += strongest * d_logit[doc, None] * self.w2[:h] / np.add.reduceat(strongest, first, axis=0, dtype=np.float32)[doc]
        d_hidden *= hidden > 0
        d_chunk = d_hidden @ self.w1.T
        d_pooled = np.where(takes_mate, 0, d_chunk)
        np.add.at(d_pooled, mate, np.where(takes_mate, d_chunk, 0))
        rows = np.arange(n_filters) * 256
        d_filters = np.stack([np.bincount((rows + at[j][peak]).ravel(), d_pooled.ravel(), 256 * n_filters)
                              .reshape(n_filters, 256) for j in range(WIDTH)]).astype(np.float32)
        return [d_filters, chunk.T @ d_hidden, d_hidden.sum(0), d_w2, np.array([d_logit.sum()])]


def fit(samples: list[tuple[bytes, int]], epochs: int = 12, batch: int = 24, rate: float = 0.01, seed: int = 7) -> QualityNet:
    """Train on (text, 0 or 1) pairs.  Without samples of both kinds the
    network stays as it was drawn, with the bias set to their rate."""
    net = QualityNet.new(seed=seed)
    labels = np.array([y for _, y in samples], np.float32)
    if len(samples) == 0 or labels.min() == labels.max():
        net.w2[:] = 0
        net.b2[:] = 4.0 if len(samples) == 0 or labels.max() > 0 else -4.0
        return net
    rng = np.random.default_rng(seed)
    weights = [net.filters, net.w1, net.b1, net.w2, net.b2]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    steps = epochs * -(-len(samples) // batch)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(samples))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            data, blocks = padded([samples[i][0] for i in rows])
            step += 1
            speed = rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for w, m, s, g in zip(weights, means, squares, net.gradients(data, blocks, labels[rows])):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= speed * m / (np.sqrt(s) + 1e-8)
    return net


def quality_model(docs: DataFrame, labels: DataFrame, train_docs: int = 2000) -> QualityNet:
    """Fit on at most ``train_docs`` labelled documents, none held out."""
    return fit([(t.encode(), int(y)) for t, y in labelled_texts(docs, labels, "quality", train_docs)])


def quality_score(net: QualityNet):
    """A column function of a text: the probability of good quality."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(np.concatenate([np.zeros(0), *(net.scores(data[a:b]) for a, b in tx.row_groups(data))]), pa.float64())

    return score


def score_documents(docs: DataFrame, labels: DataFrame, train_docs: int = 2000) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.7) of every
    document.

    Learns from ``labels`` (doc_id, quality), but never from held-out ids;
    scores depend on the text alone.  Null and empty texts get the score of
    an empty text; repeated rows are scored alike."""
    tx.bound_batches(docs.sparkSession)
    score = quality_score(quality_model(docs, labels, train_docs))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), score("text").alias("score"))
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def good_documents(docs: DataFrame, labels: DataFrame, train_docs: int = 2000) -> DataFrame:
    """The documents predicted to be good, with their columns as they are."""
    tx.bound_batches(docs.sparkSession)
    return docs.where(quality_score(quality_model(docs, labels, train_docs))(F.col("text")) >= THRESHOLD)
