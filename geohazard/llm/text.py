"""Whole batches of text as NumPy arrays: words, word hashes, window hashes.

A word is a run of bytes other than the six ASCII white-space characters.
All functions work on the value buffer of an Arrow string array, so no Python
object is made per word.  Hashes are 64-bit and equal on every machine."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import SparkSession

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

BLOCK_BYTES = 1 << 20
LONG_WORD = 32
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)      # odd, so they have inverses modulo 2**64
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def bound_batches(spark: SparkSession, megabytes: int = 16) -> None:
    """Limit the Arrow batches that Python workers receive, so that their
    memory does not depend on how long documents are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(megabytes << 20))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASES[0]))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null rows
    are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64)


def slices(column: pa.Array, limit: int = 4 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of at most ``limit`` bytes (or one longer row):
    first row, end row, their bytes, and offsets into those bytes."""
    data, offsets = buffers(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each row's first word
    (with one more entry for the end)."""
    ink = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACE[data], out=ink[1:-1])
    fresh = np.zeros(len(data) + 1, bool)               # a row begins here
    fresh[offsets] = True
    starts = np.flatnonzero(ink[1:-1] & (~ink[:-2] | fresh[:-1]))
    ends = np.flatnonzero(ink[1:-1] & (~ink[2:] | fresh[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _power_table(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i up to n at least."""
    got = _powers.get(base)
    if got is None or len(got[0]) <= n:
        size = max(n + 1, 1 << 16)
        table = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            table.append(np.multiply.accumulate(steps))
        got = _powers[base] = tuple(table)
    return got


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word.  Equal words have equal hashes.

    Words of up to LONG_WORD bytes are hashed together, by a polynomial.
    Polynomials modulo 2**64 give some long words the same hash whatever
    their base is, so longer words are hashed one by one."""
    out = np.empty(len(starts), np.uint64)
    word = 0
    while word < len(starts):
        first = starts[word]
        stop = max(word + 1, int(np.searchsorted(ends, first + BLOCK_BYTES, "right")))
        part = data[first:ends[stop - 1]]
        up, down = _power_table(_BASES[0], len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUE[part] * up[:len(part)], out=sums[1:])
        a, b = starts[word:stop] - first, ends[word:stop] - first
        out[word:stop] = (sums[b] - sums[a]) * down[a]
        word = stop
    out = mix(out)
    view = memoryview(data)
    for i in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        out[i] = xxhash.xxh3_64_intdigest(view[starts[i]:ends[i]])
    return out


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per window of ``length`` consecutive word hashes."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    up, down = _power_table(_BASES[1], len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    n = len(words) - length + 1
    return mix((sums[length:] - sums[:n]) * down[:n])


def row_of(first: np.ndarray) -> np.ndarray:
    """The row that each word belongs to, from the rows' first words."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a window of ``length`` that begins at
    one of ``starts``."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, np.minimum(starts + length, n), 1)
    return np.cumsum(edges[:n]) > 0


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The position of one occurrence of every distinct hash, and for every
    hash the index of its own among them."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(hashes)]
    index = np.empty(len(hashes), np.int64)
    index[order] = np.cumsum(new) - 1
    return order[new], index


def gather(flat: np.ndarray, sizes: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate runs of ``flat``: run i has ``sizes[i]`` entries, and
    ``index`` names the runs.  Also returns their sizes."""
    begins = np.cumsum(sizes) - sizes
    many = sizes[index]
    return flat[np.repeat(begins[index] - (np.cumsum(many) - many), many) + np.arange(many.sum())], many


def row_products(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A matrix product that adds up each row in the same order, whatever
    other rows there are."""
    out = rows[:, :1] * weights[0]
    for k in range(1, len(weights)):
        out += rows[:, k:k + 1] * weights[k]
    return out


class Memo(dict):
    """Results by key, with a bound on how many are kept and on the length of
    their keys."""

    def __init__(self, limit: int = 150_000, length: int = 4 << 20):
        super().__init__()
        self.limit, self.length, self.held = limit, length, 0

    def fill(self, lists: Iterable[list], compute) -> None:
        """Make sure that all keys in ``lists`` are present; ``compute`` gets
        those that are missing, in one list."""
        keys = set()
        for part in lists:
            keys.update(part)
        new = keys.difference(self)
        if len(self) + len(new) > self.limit or self.held > self.length:
            self.clear()
            new, self.held = keys, 0
        if new:
            new = list(new)
            self.held += sum(map(len, new))
            self.update(zip(new, compute(new)))


class Splitter:
    r"""``findall`` of a pattern with the Unicode classes \p{L}, \p{N} and
    \p{White_Space}, which must stand in brackets.  Python's own re module is
    several times faster than regex but lacks these classes, so they are
    written out for it; it takes texts of 16-bit characters."""

    def __init__(self, pattern: str):
        self.wide = regex.compile(pattern)
        narrow = "".join(chr(c) for c in range(1 << 16) if not 0xD800 <= c < 0xE000)
        for name in (r"\p{L}", r"\p{N}", r"\p{White_Space}"):
            runs = (m.group() for m in regex.finditer(f"[{name}]", narrow))
            points = [ord(c) for c in runs]
            edges = [i for i in range(1, len(points)) if points[i] != points[i - 1] + 1]
            spans = zip([0, *edges], [*edges, len(points)])
            pattern = pattern.replace(name, "".join(f"\\u{points[a]:04x}-\\u{points[b - 1]:04x}" for a, b in spans))
        self.narrow = re.compile(pattern)

    def findall(self, text: str) -> list[str]:
        small = text.isascii() or len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text)
        return (self.narrow if small else self.wide).findall(text)


def row_groups(texts: list, limit: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold ``limit`` bytes or characters, or a little
    more."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t) if t else 0
        if size >= limit:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)
