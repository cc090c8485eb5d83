"""Stretches of text that repeat themselves: "a b c a b c a b c ...".

A run is a stretch of words with a smallest period, at least twice as long as
that period, that no neighbouring word extends.  All runs of a batch of texts
are found together, by internal pattern matching: the words are cut into
blocks of 2, 4, 8 ... words, and each block looks for its next occurrences at
the distances that its size can detect.  Equal blocks lie side by side in the
suffix array, and a wavelet tree over it names the least position from a given
one on.  Where occurrences follow each other closely they form a progression,
which is taken in one step.  Every distance found is a candidate period and is
extended as far as the words agree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geohazard.llm import text as tx

LEAST = 12      # words in a run
RUNS = "array<struct<start: long, length: long, period: long>>"


class Blocks:
    """The order of all blocks of 1, 2, 4 ... words of a word sequence.

    ``ranks[k][i]`` is the place of the first suffix that begins with the same
    2**k words as suffix i, so two blocks are equal if their ranks are.
    Doubling ends when all blocks differ."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        order = np.argsort(words, kind="stable")
        rank = np.full(n + 1, -1, np.int32)     # nothing equals what lies beyond the end
        rank[order] = self._starts(words[order], np.arange(n))
        self.ranks = [rank]
        while True:
            rank, half = self.ranks[-1], 1 << len(self.ranks) - 1
            size = np.bincount(rank[:n], minlength=n)
            again = np.flatnonzero(size[rank[:n]] > 1)
            if not len(again):
                break
            # only blocks that still equal another one are ordered anew
            key = rank[again].astype(np.int64) * (n + 1) + rank[np.minimum(again + half, n)] + 1
            order = np.argsort(key, kind="stable")
            group = rank[again[order]].astype(np.int64)
            first = np.maximum.accumulate(np.where(np.diff(group, prepend=-1) != 0, np.arange(len(group)), 0))
            new = rank.copy()
            new[again[order]] = self._starts(key[order], group + np.arange(len(group)) - first)
            self.ranks.append(new)
        self.suffixes = np.empty(n, np.int64)
        self.suffixes[self.ranks[-1][:n]] = np.arange(n)

    @staticmethod
    def _starts(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The place of the first of each group of equal, sorted keys."""
        fresh = np.ones(len(keys), bool)
        fresh[1:] = keys[1:] != keys[:-1]
        return np.maximum.accumulate(np.where(fresh, places, 0))

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words agree from two places on."""
        a, length = a.copy(), np.zeros(len(a), np.int64)
        gap, end = b - a, len(self.ranks[0]) - 1
        for k in reversed(range(len(self.ranks))):
            same = self.ranks[k][np.minimum(a, end)] == self.ranks[k][np.minimum(a + gap, end)]
            a += same * (1 << k)
            length += same * (1 << k)
        return length

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words agree before two places, ``a`` being the earlier."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            low = a - length - (1 << k)
            same = (low >= 0) & (self.ranks[k][np.maximum(low, 0)] == self.ranks[k][np.maximum(low, 0) + b - a])
            length += same * (1 << k)
        return length


class WaveletTree:
    """Answers, for many ranges of a permutation at once, which is the least
    value from x on."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values)).bit_length())
        self.levels = []
        for bit in reversed(range(self.bits)):
            zero = values >> bit & 1 == 0
            self.levels.append((bit, np.concatenate([[0], np.cumsum(zero, dtype=np.int32)])))
            values = np.concatenate([values[zero], values[~zero]])

    def successor(self, low: np.ndarray, high: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The least value >= x among places low to high (exclusive); a value
        beyond all others where there is none."""
        a, b, smaller = low, high, np.zeros(len(x), np.int64)
        for bit, zeros in self.levels:
            one = x >> bit & 1 == 1
            za, zb = zeros[a], zeros[b]
            smaller += np.where(one, zb - za, 0)
            a, b = np.where(one, a - za + zeros[-1], za), np.where(one, b - zb + zeros[-1], zb)
        out = np.full(len(x), np.iinfo(np.int64).max)
        there = np.flatnonzero(smaller < high - low)
        a, b, rest, value = low[there], high[there], smaller[there], np.zeros(len(there), np.int64)
        for bit, zeros in self.levels:
            za, zb = zeros[a], zeros[b]
            one = rest >= zb - za
            rest = rest - np.where(one, zb - za, 0)
            a, b = np.where(one, a - za + zeros[-1], za), np.where(one, b - zb + zeros[-1], zb)
            value += one * (1 << bit)
        out[there] = value
        return out


def _occurrences(blocks: Blocks, tree: WaveletTree, k: int, least: int, most: int):
    """Blocks of 2**k words with the distances, from ``least`` to ``most``, at
    which they occur again.  Distances within one run of the block's own
    period are left out, as the run has the shorter period."""
    rank, width, n = blocks.ranks[k], 1 << k, len(blocks.suffixes)
    size = np.bincount(rank[:n], minlength=n)
    at = np.arange(0, n, width)
    at = at[(size[rank[at]] > 1) & (at + least < n)]
    low = rank[at].astype(np.int64)
    high, x, last = low + size[low], at + least, np.full(len(at), -n)
    while len(at):
        found = tree.successor(low, high, x)
        near = found <= np.minimum(at + most, n - 1)
        at, low, high, found, last = at[near], low[near], high[near], found[near], last[near]
        yield at, found - at
        step = found - last
        close = np.flatnonzero(step <= width // 2)
        last = found.copy()
        if len(close):
            # the block has this period: more occurrences follow at the same distance
            a, o, d = at[close], found[close], step[close]
            count = np.minimum(d + blocks.after(o, o + d) - width, a + most - o) // d
            own = np.maximum(0, (a + d + blocks.after(a, a + d) - width - o) // d)
            new = np.maximum(count - own, 0)
            j = np.arange(new.sum()) - np.repeat(np.cumsum(new) - new - own, new) + 1
            yield np.repeat(a, new), np.repeat(o - a, new) + j * np.repeat(d, new)
            last[close] = o + count * d
        x = last + 1
        inside = x < n
        at, low, high, x, last = at[inside], low[inside], high[inside], x[inside], last[inside]


def find_runs(words: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of at least ``least`` words,
    by start and period.  ``least`` must be 8 or more."""
    none = np.zeros(0, np.int64)
    if len(words) < least:
        return none, none, none
    blocks = Blocks(words)
    tree = WaveletTree(blocks.suffixes)
    found = [(none, none, none)]
    for k in range(1, len(blocks.ranks)):
        # a run of period q holds an aligned block of (q + 1) / 2 words and its next occurrence
        for at, period in _occurrences(blocks, tree, k, 1 if k == 1 else (2 << k) - 1, (4 << k) - 2):
            end = at + period + blocks.after(at, at + period)
            start = at - blocks.before(at, at + period)
            run = end - start >= np.maximum(least, 2 * period)
            found.append((start[run], end[run], period[run]))
    start, end, period = map(np.concatenate, zip(*found))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _collapse(batches):
    for batch in batches:
        for row, end_row, data, offsets in tx.slices(batch.column(1), 2 << 20):
            starts, ends, first = tx.word_spans(data, offsets)
            counts = np.diff(first)
            # every text is followed by a word of its own, which no run can cross
            words = np.empty(len(starts) + len(counts), np.int64)
            place = np.arange(len(starts)) + tx.row_of(first)
            words[place] = tx.distinct(tx.word_hashes(data, starts, ends))[1]
            words[first[1:] + np.arange(len(counts))] = len(starts) + np.arange(len(counts))
            start, end, period = find_runs(words)
            edges = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
            kept = np.cumsum(edges)[place] == 0
            # a kept word takes one white space along, unless it is the text's last
            rows = tx.row_of(first)[kept]
            final = np.append(rows[1:] != rows[:-1], True)[:len(rows)]
            inside = np.bincount(starts[kept], minlength=len(data) + 2) - np.bincount(ends[kept] + ~final, minlength=len(data) + 2)
            inside = np.cumsum(inside)[:len(data)] > 0
            body = np.where(tx.SPACE[data], np.uint8(32), data)[inside]
            bounds = np.concatenate([[0], np.cumsum(inside)])[offsets].astype(np.int64)
            text = pa.Array.from_buffers(pa.large_string(), len(counts), [None, pa.py_buffer(bounds), pa.py_buffer(body)])
            head = first + np.arange(len(first))
            owner = np.searchsorted(head, start, "right") - 1
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner, np.arange(len(counts) + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(start - head[owner]), pa.array(end - start), pa.array(period)], names=["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end_row - row), text.cast(pa.string()), pa.array(counts), lists],
                                             names=["doc_id", "text", "n_words", "runs"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, text, n_words and runs of every document.

    ``runs`` lists start (word number), length and smallest period of each
    stretch of 12 or more words that repeats itself at least twice, by start
    and period.  In ``text`` only the first period of each run is left, and
    one space separates the words.  A null or empty text has no words and no
    runs; repeated rows are treated alike.

    Texts are searched in batches of 2 MB, a longer one by itself; memory
    grows with a batch's words times the logarithm of its longest repeat."""
    tx.bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _collapse, f"doc_id long, text string, n_words long, runs {RUNS}")
