"""Encoding and decoding with a BPE vocabulary of lower-case words.

Text between two possible splits, such as a word, is merged as one sequence.
Where it is long (an unbroken run of letters), the runs' halves are encoded
in parallel, down to short leaves, and the tree is put together again: at
each join a window round the seam is encoded anew and grows until its first
and last token are those that both sides already had.  Then both
neighbourhoods stand, and the whole is what one pass would have given."""

from __future__ import annotations

import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geohazard.llm import merges
from geohazard.llm import text as tx

# How the vocabulary splits lower-case text; white space is dropped.  Here a
# line break separates words.
SPLIT = r"\n|'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+"
LEAF = 64


class Codec:
    """Encodes and decodes; remembers the ids of frequent words."""

    def __init__(self, path: str, leaf: int = LEAF):
        self.merges = merges.load(path)
        self.leaf = leaf
        added = {t["content"]: t["id"] for t in self.merges.config.get("added_tokens") or []}
        self.special = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self.added = added
        self.split = tx.Splitter(SPLIT)
        self.tokens = {i: t.encode() for t, i in [*self.merges.ids.items(), *added.items()]}
        self.words, self.runs = tx.Memo(), tx.Memo()

    def _base(self, tokens: list[int]) -> list[int]:
        """The unmerged symbols of tokens."""
        out, stack = [], tokens[::-1]
        while stack:
            token = stack.pop()
            if token in self.merges.parts:
                left, right = self.merges.parts[token]
                stack += (right, left)
            else:
                out.append(token)
        return out

    def _encode(self, sequences: list[np.ndarray]) -> list[list[int]]:
        if not sequences:
            return []
        lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
        flat, sizes = self.merges.merge(np.concatenate(sequences), lengths)
        flat, ends = flat.tolist(), np.cumsum(sizes).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def _join(self, pairs: list[tuple[list[int], list[int]]]) -> list[list[int]]:
        """Encodings of concatenated texts from the encodings of their
        halves, all joins together."""
        out: list[list[int]] = [[]] * len(pairs)
        open_, width = list(range(len(pairs))), 1
        while open_:
            windows = [np.array(self._base(pairs[i][0][-width:] + pairs[i][1][:width]), np.int32) for i in open_]
            unsettled = []
            for i, middle in zip(open_, self._encode(windows)):
                left, right = pairs[i]
                if (width >= len(left) or middle[0] == left[-width]) and (
                        width >= len(right) or middle[-1] == right[width - 1]):
                    out[i] = left[:-width] + middle + right[width:]
                else:
                    unsettled.append(i)
            open_, width = unsettled, 2 * width
        return out

    def encode_runs(self, runs: list[str]) -> list[bytes]:
        """The ids of unsplit texts, as little-endian 32-bit integers."""
        symbols, lengths = self.merges.symbols([r.encode() for r in runs])
        if (long := np.flatnonzero(lengths > self.leaf)).size == 0:
            flat, sizes = self.merges.merge(symbols, lengths)
            data, ends = flat.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
            return [data[a:b] for a, b in zip([0, *ends], ends)]
        out = [b""] * len(runs)
        short = np.flatnonzero(lengths <= self.leaf).tolist()
        for i, ids in zip(short, self.encode_runs([runs[i] for i in short]) if short else []):
            out[i] = ids
        ends = np.cumsum(lengths)
        leaves, trees = [], []
        for a, b in zip((ends - lengths)[long].tolist(), ends[long].tolist()):
            n = 1
            while (b - a) / n > self.leaf:
                n *= 2
            trees.append(range(len(leaves), len(leaves) + n))
            leaves += [symbols[a + (b - a) * i // n:a + (b - a) * (i + 1) // n] for i in range(n)]
        leaves = self._encode(leaves)
        trees = [[leaves[i] for i in t] for t in trees]
        while open_ := [t for t in trees if len(t) > 1]:
            joined = iter(self._join([(t[i], t[i + 1]) for t in open_ for i in range(0, len(t), 2)]))
            for t in open_:
                t[:] = [next(joined) for _ in range(len(t) // 2)]
        for i, t in zip(long.tolist(), trees):
            out[i] = np.array(t[0], "<u4").tobytes()
        return out

    def _normalized(self, text: str) -> str:
        if not text.isascii():
            # lower-casing is by character, also for a sigma that ends a word
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of words, all split in one pass."""
        text = b"\n".join(words).decode("utf-8", "replace")
        if self.special and self.special.search(text):
            special = [bool(self.special.search(w.decode("utf-8", "replace"))) for w in words]
            plain = iter(self._encode_words([w for w, s in zip(words, special) if not s] or [b"a"]))
            return [self._encode_special(w) if s else next(plain) for w, s in zip(words, special)]
        runs = self.split.findall(self._normalized(text))
        self.runs.fill([runs], self.encode_runs)
        ids = list(map(self.runs.__getitem__, runs))
        breaks = [i for i, r in enumerate(runs) if r == "\n"]
        return [ids[a + 1] if b == a + 2 else b"".join(ids[a + 1:b]) for a, b in zip([-1, *breaks], [*breaks, len(runs)])]

    def _encode_special(self, word: bytes) -> bytes:
        parts = self.special.split(word.decode("utf-8", "replace"))
        return b"".join(self.added[p].to_bytes(4, "little") if i % 2 else
                        b"".join(self._encode_words([p.encode()])) for i, p in enumerate(parts) if p)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that lie one after another in ``data``, and how
        many each text has.  Every distinct word is looked up once."""
        starts, ends, first = tx.word_spans(data, offsets)
        if not len(starts):
            return np.zeros(0, "<u4"), np.zeros(len(offsets) - 1, np.int64)
        one, index = tx.distinct(tx.word_hashes(data, starts, ends))
        body = data.tobytes()
        words = [body[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())]
        self.words.fill([words], self._encode_words)
        ids = list(map(self.words.__getitem__, words))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, many = tx.gather(np.frombuffer(b"".join(ids), "<u4"), sizes, index)
        return flat, np.diff(np.concatenate([[0], np.cumsum(many)])[first])

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens of ids, joined by spaces; ends of words stay marked."""
        return b" ".join(map(self.tokens.__getitem__, ids.tolist()))


def id_column(flat: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Runs of ids as a binary column of little-endian 32-bit integers."""
    offsets = np.concatenate([[0], 4 * np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(flat.astype("<u4"))])


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def encode_decode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, ids (binary, little-endian 32-bit integers) and the decoded
    text of every document.

    ``vocabulary`` is the path of the vocabulary file, readable on all
    executors; it defaults to word_bpe_49k.json in TOKENIZER_DIR.  The result
    is that of the tokenizers library without added tokens, and special
    tokens written in a text are encoded as such.  A null or empty text has
    no ids and decodes to an empty text."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches):
        for batch in batches:
            for row, end, data, offsets in tx.slices(batch.column(1)):
                flat, sizes = codec(path).encode(data, offsets)
                ends = np.cumsum(sizes)
                decoded = [codec(path).decode(flat[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), id_column(flat, sizes), pa.array(decoded, pa.binary()).cast(pa.string())],
                    names=["doc_id", "ids", "decoded"])

    tx.bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids binary, decoded string")
