"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint has a bit set where more than half of its
shingles' hashes have it set, so similar documents differ in few bits.
Documents are linked at a given number of differing bits or fewer.

Fingerprints are compared bit-sliced.  A block of 64 fingerprints is stored
as 64 bit planes: word i holds bit i of each of them.  One query bit XORed
with a plane gives 64 differences at once, which carry-save counters (three
planes into one sum and one carry word) add up; a block is abandoned as soon
as every fingerprint in it is beyond the radius.

Only fingerprints that agree in some parts of their bits are compared: cut
into more parts than bits may differ, two linked fingerprints must agree in
the parts without a difference.  That finds every link."""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geohazard.llm import text as tx
from geohazard.operators.components import components
from geohazard.storage import stored

FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _fingerprint(words: list[bytes], shingle: int) -> int:
    """The fingerprint of a word sequence; no words give zero."""
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    ends = ends[-n:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, 1 << 14):
        hashes = np.array([digest(joined[a:b], 42) for a, b in
                           zip(starts[at:min(n, at + (1 << 14))].tolist(), ends[at:at + (1 << 14)].tolist())], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and the 64-bit fingerprint of the text's word shingles.

    A-Z are lower-cased; shingles of ``shingle`` words count as often as they
    occur; a shorter text is one shingle, and a text without words (or null)
    has fingerprint 0."""
    def run(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = [_fingerprint((t.as_py() or b"").lower().split(), shingle) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["doc_id", "print"])

    tx.bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, print long")


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """64 planes of one word for each block of 64 fingerprints; the last
    block is filled up with zeros."""
    blocks = -(-len(prints) // 64)
    padded = np.zeros(blocks * 64, np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(blocks, 64, 8), axis=2, bitorder="little")
    planes = np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(planes).view(np.uint64).reshape(64, blocks)


def close_blocks(prints: np.ndarray, planes: np.ndarray, query: np.ndarray, block: np.ndarray,
                 radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare fingerprint ``query[i]`` with all 64 of block ``block[i]``.
    Returns the pairs that are left and a word of which bit j is set if the
    block's fingerprint j is within the radius."""
    width = max(2, radius.bit_length())
    # counters start so high that they overflow just beyond the radius
    start = (1 << width) - 1 - radius
    counters = [np.full(len(query), FULL if start >> j & 1 else 0, np.uint64) for j in range(width)]
    beyond = np.zeros(len(query), np.uint64)

    def add(bits: np.ndarray, weight: int) -> None:
        for j in range(weight, width):
            counters[j], bits = counters[j] ^ bits, counters[j] & bits
        np.bitwise_or(beyond, bits, out=beyond)

    for plane in range(0, 64, 3):
        differ = []
        for p in range(plane, min(64, plane + 3)):
            bit = (prints[query] >> np.uint64(p)) & np.uint64(1)
            differ.append(planes[p][block] ^ (np.uint64(0) - bit))
        if len(differ) == 3:
            x, y, z = differ
            add(x ^ y ^ z, 0)
            add((x & y) | (z & (x ^ y)), 1)
        else:
            for x in differ:
                add(x, 0)
        if plane % 6 == 3:
            alive = np.flatnonzero(beyond != FULL)
            if len(alive) < 0.7 * len(query):
                query, block, beyond = query[alive], block[alive], beyond[alive]
                counters = [c[alive] for c in counters]
    alive = beyond != FULL
    return query[alive], block[alive], ~beyond[alive]


def _smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n-1, the smallest node reachable over the links."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def links_within(group: np.ndarray, prints: np.ndarray, radius: int, step: int = 1 << 14) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a group which a chain of steps
    within the radius connects.  Rows must be sorted by group; ``step`` blocks
    at a time have their links joined."""
    edge = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    size = np.diff(np.append(edge, len(group)))
    edge, size = edge[size > 1], size[size > 1]
    blocks = -(-size // 64)
    first_block = np.concatenate([[0], np.cumsum(blocks)])
    # each group's fingerprints, with its last block filled up
    slot = np.repeat(first_block[:-1] * 64 - edge, size)
    rows = np.concatenate([np.zeros(0, np.int64), np.repeat(edge - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
                           + np.arange(size.sum())]).astype(np.int64)
    slot = slot + rows
    row_at = np.full(first_block[-1] * 64, -1)
    row_at[slot] = rows
    planes = bit_planes(np.where(row_at >= 0, prints[row_at], np.uint64(0)))
    label = np.arange(len(prints))
    per_row = np.repeat(blocks, size)
    ends = np.cumsum(per_row)
    at = 0
    while at < len(rows):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + (1 << 17), "right")))
        many = per_row[at:stop]
        query = np.repeat(rows[at:stop], many)
        block = np.repeat(np.repeat(first_block[:-1], size)[at:stop], many) + (
            np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many))
        query, block, close = close_blocks(prints, planes, query, block, radius)
        for part in range(0, len(query), step):         # 64 candidates each
            q, b, c = query[part:part + step], block[part:part + step], close[part:part + step]
            which, lane = np.nonzero(np.unpackbits(c.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            other = row_at[b[which] * 64 + lane]
            new = other > q[which]
            if new.any():
                # only the roots of the links' nodes are relabelled
                roots = np.concatenate([q[which][new], other[new]])
                while not np.array_equal(label[roots], roots):
                    roots = label[roots]
                nodes, place = np.unique(roots, return_inverse=True)
                label[nodes] = nodes[_smallest_linked(*np.split(place, 2), len(nodes))]
        at = stop
    while not np.array_equal(label[label], label):
        label = label[label]
    linked = np.flatnonzero(label != np.arange(len(label)))
    return prints[linked], prints[label[linked]]


def part_masks(n_prints: int, radius: int) -> list[int]:
    """Masks of the bit parts on which to match: fingerprints within the
    radius agree under at least one.  The more fingerprints there are, the
    more parts are cut, which makes masks more selective: about 4,096 random
    fingerprints or fewer agree under a mask."""
    parts = radius + 1
    while parts < min(radius + 5, 64) and n_prints / 2 ** (64 * (parts - radius) / parts) > 4096:
        parts += 1
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    assert len(list(combinations(masks, parts - radius))) == comb(parts, radius)
    return [sum(chosen) for chosen in combinations(masks, parts - radius)]


def fingerprint_links(prints: DataFrame, radius: int = 4, group_rows: int = 1 << 15) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints within ``radius``
    differing bits: enough of them to connect whatever all pairs would.

    A group of more than ``group_rows`` fingerprints that agree under a mask
    is cut into chunks, and each two chunks are compared in a task group of
    their own, so no task holds a hot group."""
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    masks = part_masks(prints.count(), radius)
    keyed = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(signed(m))).alias("bits"))
        for i, m in enumerate(masks)])).alias("m")).select("print", F.xxhash64("m.mask", "m.bits").alias("part"))
    large = (keyed.groupBy("part").count().where(F.col("count") > group_rows)
             .select("part", F.ceil(F.col("count") / group_rows).cast("int").alias("chunks")))
    chunk = F.pmod(F.xxhash64("print"), F.col("chunks")).cast("int")
    cells = F.when(F.col("chunks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                    lambda c: F.xxhash64(F.least(c, chunk), F.greatest(c, chunk))))
    cells = (keyed.join(large, "part", "left").select("print", "part", F.explode(cells).alias("cell"))
             .select("print", F.xxhash64("part", "cell").alias("part")))

    def run(batches):
        held = [np.zeros((2, 0), np.int64)]
        for batch in batches:
            held.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
            if sum(x.shape[1] for x in held) < group_rows:
                continue
            rows = np.concatenate(held, 1)
            whole = int(np.searchsorted(rows[0], rows[0, -1]))      # the last group may go on
            held = [rows[:, whole:]]
            if whole:
                yield _links(rows[:, :whole], radius)
        yield _links(np.concatenate(held, 1), radius)

    return (cells.repartition("part").sortWithinPartitions("part").select("part", "print")
            .mapInArrow(run, "a long, b long").distinct())


def _links(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    a, b = links_within(rows[0], rows[1].view(np.uint64), radius)
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, fingerprint (16 hex
    digits) and component_id, the smallest doc_id that can be reached over
    links of at most ``radius`` differing fingerprint bits.

    Takes doc_id and text and leaves other columns unread.  Every row gets a
    row; a document without near-duplicates is its own component.  Texts that
    are null or have no words share fingerprint 0 and so form one group.
    Equal fingerprints are grouped before the comparison, so exact copies
    cost one row each.  Rows with a null doc_id take part and never name a
    component unless all its ids are null."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = components(fingerprint_links(distinct.select("print"), radius)).withColumnRenamed("node", "print")
    named = stored(distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")), "named")
    # only components of several fingerprints need another minimum
    joined = named.join(roots.select("print"), "print", "left_semi").groupBy("root").agg(F.min("first").alias("least"))
    component = named.join(joined, "root", "left").select("print", F.coalesce("least", "first").alias("component_id"))
    return prints.join(component, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def distinct_documents(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest
    doc_id, with all its columns.  Of equal rows one stays.  Documents without
    a doc_id can't be told apart by it, so where no other document of their
    group has one, all their different texts stay."""
    kept = near_duplicates(docs, shingle, radius).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    found = docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
    # whole texts are dealt by their content only where ids don't tell rows apart
    unclear = kept.groupBy("doc_id").count().where(F.col("doc_id").isNull() | (F.col("count") > 1))
    return found if unclear.isEmpty() else found.dropDuplicates(["doc_id", "text"])
