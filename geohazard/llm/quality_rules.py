"""Quality rules: counts that mark degenerate text, and how much a text looks
like trusted text rather than like the raw corpus.

The comparison is a log-likelihood ratio of hashed byte n-grams under two
multinomials, one of trusted documents and one of the whole corpus, divided
by the number of n-grams.  It is a fixed function of the text, so every
document is kept or rejected by the same threshold, without drawing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geohazard.llm import text as tx

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
NGRAM = 4
SHORT = 200     # added to the number of n-grams, so that one odd number does not decide a short text
BROADCAST_IDS = 2_000_000       # about 100 MB in each executor
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


def ngram_buckets(data: np.ndarray, bits: int) -> np.ndarray:
    """The bucket of the n-gram that begins at each byte."""
    if len(data) < NGRAM:
        return np.zeros(0, np.int64)
    wide = data.astype(np.uint32)
    n = len(data) - NGRAM + 1
    code = wide[:n] | wide[1:n + 1] << np.uint32(8) | wide[2:n + 2] << np.uint32(16) | wide[3:n + 3] << np.uint32(24)
    return ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)).astype(np.int64)


def _inner(offsets: np.ndarray, size: int) -> np.ndarray:
    """Which n-grams lie within one document."""
    inner = np.ones(max(0, size - NGRAM + 1), bool)
    for back in range(1, NGRAM):
        at = offsets[1:-1] - back
        inner[at[(at >= 0) & (at < len(inner))]] = False
    return inner


def ngram_counts(docs: DataFrame, trusted: DataFrame, bits: int) -> DataFrame:
    """Per bucket, the n-grams of all documents and those of the trusted
    ones; ``trusted`` has distinct doc_ids.

    Up to BROADCAST_IDS trusted ids are sent to the documents.  More of them
    meet the documents in a shuffle, which gives the same counts."""
    def run(batches):
        counts = np.zeros((2, 1 << bits), np.int64)
        for batch in batches:
            weight = batch.column(1).to_numpy(zero_copy_only=False)
            for row, end, data, offsets in tx.slices(batch.column(0), 2 << 20):
                buckets = ngram_buckets(data, bits)
                inner = _inner(offsets, len(data))
                counts[0] += np.bincount(buckets[inner], minlength=1 << bits)
                if weight[row:end].any():
                    inner &= np.repeat(weight[row:end], np.diff(offsets))[:len(inner)]
                    counts[1] += np.bincount(buckets[inner], minlength=1 << bits)
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])],
                                         names=["bucket", "raw", "target"])

    marked = trusted.select(F.col("doc_id").alias("_id"), F.lit(True).alias("_trusted"))
    # the number is known before the join is planned, so texts are not shuffled to find it out
    marked = marked.hint("broadcast" if trusted.count() <= BROADCAST_IDS else "merge")
    return (docs.join(marked, F.col("doc_id") == F.col("_id"), "left")
            .select("text", F.coalesce("_trusted", F.lit(False)).alias("trusted"))
            .mapInArrow(run, "bucket long, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")))


def log_ratios(docs: DataFrame, labels: DataFrame, bits: int = 17) -> np.ndarray:
    """Log-likelihood ratio of each n-gram bucket.

    The corpus multinomial counts every document.  The target multinomial
    counts every document that ``labels`` (doc_id, quality) marks with quality
    1.  Without trusted text all ratios are 0."""
    trusted = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = np.zeros((2, 1 << bits))
    for r in ngram_counts(docs, trusted, bits).collect():       # at most 2**bits rows
        counts[:, r.bucket] = r.raw, r.target
    if not counts[1].sum():
        return np.zeros(1 << bits, np.float32)
    # smoothed towards the corpus, so n-grams that are rare in both stay near 0
    raw = (counts[0] + 0.5) / (counts[0] + 0.5).sum()
    target = (counts[1] + 20 * raw * len(raw) / 100) / (counts[1].sum() + 20 * len(raw) / 100)
    return np.log(target / raw).astype(np.float32)


def _duplicate_lines(text: bytes) -> int:
    seen, again = set(), 0
    if b"\n" not in text:
        return 0
    for line in text.split(b"\n"):
        if line in seen:
            again += 1
        elif line.strip():
            seen.add(line)
    return again


def _rows(data: np.ndarray, offsets: np.ndarray, ratios: np.ndarray) -> list[np.ndarray]:
    """The figures of COUNTS for one slice of documents."""
    n = len(offsets) - 1
    per_doc = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    starts, ends, first = tx.word_spans(data, offsets)
    ink = ~tx.SPACE[data] & ((data & 0xC0) != 0x80)     # a byte that begins a character
    body = data.tobytes()
    lines = [_duplicate_lines(body[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    # windows of five words, told apart by document
    hashes = tx.window_hashes(tx.word_hashes(data, starts, ends), 5)
    rows = tx.row_of(first)
    at = np.flatnonzero(rows[:len(hashes)] == rows[4:]) if len(hashes) else np.zeros(0, np.int64)
    keys = hashes[at] ^ tx.mix(rows[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys) + 1, bool)
    again[1:-1] = same
    repeated = tx.covered(at[order[again[:-1] | again[1:]]], 5, len(starts))
    repeats = np.diff(np.concatenate([[0], np.cumsum(repeated)])[first])
    inner = _inner(offsets, len(data))
    sums = np.zeros(len(data) + 1)
    np.cumsum(np.where(inner, ratios[ngram_buckets(data, int(len(ratios)).bit_length() - 1)], 0), out=sums[1:len(inner) + 1])
    sums[len(inner) + 1:] = sums[len(inner)]
    total = np.diff(offsets) + SHORT
    return [np.diff(first), per_doc(ink), per_doc(SYMBOLS[data]), np.array(lines, np.int64).reshape(n), repeats,
            np.diff(sums[offsets]) / total]


def quality_figures(ratios: np.ndarray):
    """A column function of a text: a struct of its counts and log_ratio, the
    mean log-likelihood ratio of its n-grams.  Null texts count as empty."""
    fields = [f.split() for f in COUNTS.split(", ")]
    kinds = {"long": pa.int64(), "double": pa.float64()}

    @F.arrow_udf(f"struct<{', '.join(f'{n}: {t}' for n, t in fields)}>")
    def figures(texts: pa.Array) -> pa.Array:
        parts = [_rows(data, offsets, ratios) for _, _, data, offsets in tx.slices(texts, 2 << 20)]
        columns = [np.concatenate(c) if parts else [] for c in (zip(*parts) if parts else [[]] * len(fields))]
        return pa.StructArray.from_arrays([pa.array(c, kinds[t]) for c, (_, t) in zip(columns, fields)],
                                          names=[n for n, _ in fields])

    return figures


def base_failed(figures: Column) -> Column:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (figures["n_words"] < 10) | (100 * figures["n_repeat_words"] > 20 * figures["n_words"])


def kept(figures: Column, threshold: float = -0.5) -> Column:
    """The verdict: no base rule failed, and the text's n-grams are not much
    more typical of the raw corpus than of trusted text."""
    return ~base_failed(figures) & (figures["log_ratio"] >= threshold)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, the counts, log_ratio, base_failed and kept.

    Reads doc_id and text of ``docs`` and doc_id and quality of ``labels``.
    A null text counts as empty and fails; repeated rows are judged alike."""
    tx.bound_batches(docs.sparkSession)
    figures = quality_figures(log_ratios(docs, labels))
    judged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), figures("text").alias("f"))
    return judged.select("doc_id", "f.*", base_failed(F.col("f")).alias("base_failed"), kept(F.col("f")).alias("kept"))


def passing(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns as they are."""
    tx.bound_batches(docs.sparkSession)
    return docs.where(kept(quality_figures(log_ratios(docs, labels))(F.col("text"))))
