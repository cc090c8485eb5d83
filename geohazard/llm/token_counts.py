"""Token counts of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geohazard.llm import merges
from geohazard.llm import text as tx

# How byte-level vocabularies split text: English contractions, letters,
# numbers and other characters with a space before them, then white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|[\p{White_Space}]+(?![^\p{White_Space}])|[\p{White_Space}]+")
STRIDE = 1 << 20


class Counter:
    """Counts tokens, and remembers the counts of frequent words.

    Text always splits before a space that something other than white space
    follows.  So it is cut there first, and only words that are new are split
    and merged."""

    def __init__(self, path: str):
        self.merges = merges.load(path)
        self.special = [t["content"] for t in self.merges.config.get("added_tokens") or []]
        self.split = tx.Splitter(SPLIT)
        self.gap = re.compile(r" (?=\s|$)")
        self.words, self.pieces = tx.Memo(), tx.Memo()

    def _piece_sizes(self, pieces: list[str]) -> list[int]:
        return self.merges.merge(*self.merges.symbols([p.encode() for p in pieces]))[1].tolist()

    def _word_sizes(self, words: list[str]) -> list[int]:
        """Counts of words with a space before them."""
        pieces = self.split.findall(" " + " ".join(words))
        self.pieces.fill([pieces], self._piece_sizes)
        sizes = np.fromiter(map(self.pieces.__getitem__, pieces), np.int64, len(pieces))
        first = np.fromiter((p[0] == " " for p in pieces), bool, len(pieces))
        return np.add.reduceat(sizes, np.flatnonzero(first)).tolist()

    def _cut(self, text: str) -> tuple[list[str], list[str]]:
        """Words that follow a space, and pieces of the rest."""
        if self.gap.search(text) is None:
            head, *words = text.split(" ")
            return words, self.split.findall(head) if head else []
        return [], self.split.findall(text)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text.  Special tokens written in a text count as
        one token each."""
        out = [0] * len(texts)
        parts = []
        for row, text in enumerate(texts):
            whole = [text]
            for token in self.special:
                if token in text:
                    whole = [p for part in whole for p in part.split(token)]
            out[row] = len(whole) - 1
            for part in whole:
                # long texts in strides, cut before a space and a letter
                while len(part) > STRIDE and (seam := _SEAM.search(part, STRIDE)):
                    parts.append((row, part[:seam.start()]))
                    part = part[seam.start():]
                parts.append((row, part))
        for first, end in tx.row_groups([p for _, p in parts]):
            cut = [self._cut(p) for _, p in parts[first:end]]
            self.words.fill([words for words, _ in cut], self._word_sizes)
            self.pieces.fill([pieces for _, pieces in cut], self._piece_sizes)
            for (row, _), (words, pieces) in zip(parts[first:end], cut):
                out[row] += sum(map(self.words.__getitem__, words)) + sum(map(self.pieces.__getitem__, pieces))
        return out


_SEAM = re.compile(r" [A-Za-z]")


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    return Counter(path)


def token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every text.

    ``vocabulary`` is the path of a byte-level BPE vocabulary in the
    tokenizers library's format, readable on all executors; it defaults to
    byte_bpe_50k.json in TOKENIZER_DIR.  The counts are those of the library
    without added tokens.  A null or empty text has none."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def run(batches):
        for batch in batches:
            texts = batch.column(1).fill_null("").to_pylist()
            counts = counter(path).count(texts)
            size = np.diff(tx.buffers(batch.column(1))[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), pa.array(counts, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    tx.bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
