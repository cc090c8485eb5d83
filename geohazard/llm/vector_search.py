"""Exact search for the highest inner products among many vectors.

By the Cauchy-Schwarz inequality, the means and deviations of a vector's
segments bound its inner product with another vector (and so the distance
between them).  Bounds are computed coarse to fine, with more and shorter
segments each time; only pairs whose bound reaches the query's k-th best score
so far are multiplied out.  Vectors travel in blocks, as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geohazard.storage import stored

LEVELS = (4, 16, 32, 48)
BLOCK = 4096
FIRST, STEP = 256, 1024     # candidates compared at a time: at first, and at most


def _summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that the inner product
    of two summaries is at least that of the vectors."""
    cuts = np.array_split(np.arange(vectors.shape[1]), min(segments, vectors.shape[1]))
    out = []
    for c in cuts:
        part = vectors[:, c].astype(np.float64)
        mean = part.mean(1)
        out.append(mean * np.sqrt(len(c)))
        if len(c) > 1:
            out.append(np.sqrt(((part - mean[:, None]) ** 2).sum(1)))
    return np.stack(out, 1).astype(np.float32)


def _exact(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest type in which all inner products are exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


class Best:
    """The best ``k`` candidates so far of each query in a block.
    ``multiplied`` counts the pairs that no bound ruled out."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.summaries = [_summary(vectors, s) for s in LEVELS]
        self.least = np.full(len(ids), -np.inf)         # the k-th best score
        self.rows = np.zeros((3, 0), np.int64)          # query row, vec_id, score
        self.seen = self.multiplied = 0

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare the queries with a block of candidates: a few at first,
        since bounds rule out more once good scores are known."""
        at = 0
        while at < len(ids):
            step = min(max(FIRST, self.seen), STEP)
            self._compare(ids[at:at + step], vectors[at:at + step])
            self.seen += step
            at += step

    def _within_reach(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a candidate that may belong to the best."""
        asked, others = np.arange(len(self.ids)), np.arange(len(vectors))
        near = np.ones((len(asked), len(others)), bool)
        if np.isfinite(self.least).any():
            for mine, segments in zip(self.summaries, LEVELS):
                bound = mine[asked] @ _summary(vectors[others], segments).T
                slack = 1 + 1e-5 * np.abs(bound).max(initial=0)     # for rounding
                near = bound >= (self.least[asked, None] - slack)
                rows, columns = near.any(1), near.any(0)
                asked, others, near = asked[rows], others[columns], near[rows][:, columns]
        query, at = np.nonzero(near)
        return asked[query], others[at]

    def _compare(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        query, at = self._within_reach(vectors)
        other = self.ids[query] != ids[at]              # a query may meet itself
        query, at = query[other], at[other]
        self.multiplied += len(query)
        kind = _exact(self.vectors, vectors)
        mine, theirs = self.vectors.astype(kind), vectors.astype(kind)
        scores = np.concatenate([np.zeros(0, np.int64)] + [
            np.einsum("ij,ij->i", mine[query[i:i + BLOCK]], theirs[at[i:i + BLOCK]]).astype(np.int64)
            for i in range(0, len(query), BLOCK)])
        good = scores >= self.least[query]
        rows = np.concatenate([self.rows, np.stack([query[good], ids[at[good]], scores[good]])], 1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        first = np.searchsorted(rows[0], np.arange(len(self.ids) + 1))
        rank = np.arange(rows.shape[1]) - first[rows[0]]
        full = np.diff(first) >= self.k
        self.least[full] = rows[2][first[:-1][full] + self.k - 1]
        self.rows = rows[:, rank < self.k]

    def result(self) -> pa.RecordBatch:
        query, found, score = self.rows
        return pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(found), pa.array(score)],
                                          names=["query_id", "vec_id", "score"])


def _blocks(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, values) as matrices of up to BLOCK rows of one width."""
    def run(batches):
        for batch in batches:
            ids, values = batch.column(0).to_numpy(), batch.column(1)
            widths = values.value_lengths().to_numpy(zero_copy_only=False)
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                matrix = values.take(pa.array(rows)).flatten().to_numpy().reshape(-1, width)
                for at in range(0, len(rows), BLOCK):
                    part = rows[at:at + BLOCK]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([width], pa.int32()), pa.array([int(ids[part[0]])]), pa.array([ids[part].tobytes()]),
                         pa.array([matrix[at:at + BLOCK].tobytes()])], names=["width", "block", "ids", "matrix"])

    return vectors.mapInArrow(run, "width int, block long, ids binary, matrix binary")


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """Each query's ``k`` highest scores: query_id, rank (from 1), vec_id and
    score.

    ``vectors`` has vec_id and embedding; ``queries`` is a condition on
    vec_id that picks the queries, and every other vector is a candidate.
    Components become floor(scale * x), and the score is the integer inner
    product.  Ties go to the smaller vec_id.  Vectors that are null, empty or
    hold null or non-finite components take no part; vectors of different
    widths are not compared.  Of repeated ids one row counts, that with the
    smallest vector."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    sound = (F.size("embedding") > 0) & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    clean = stored(vectors.where("vec_id is not null and embedding is not null").where(sound)
                   .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("values"))
                   .groupBy("vec_id").agg(F.min("values").alias("values")), "vectors")
    # every query block goes to each group of candidates
    groups = max(1, min(-(-clean.count() // (8 * BLOCK)), 4 * vectors.sparkSession.sparkContext.defaultParallelism))
    asked = _blocks(clean.where(queries)).select("width", "block", "ids", "matrix", F.explode(
        F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    candidates = _blocks(clean).select("width", F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int").alias("group"),
                                       F.col("ids").alias("other_ids"), F.col("matrix").alias("other_matrix"))

    def run(batches):
        current, best = None, None
        for batch in batches:
            for width, block, ids, matrix, other_ids, other_matrix in zip(*(c.to_pylist() for c in batch.columns)):
                if (width, block) != current:
                    if best:
                        yield best.result()
                    current = width, block
                    best = Best(np.frombuffer(ids, np.int64), np.frombuffer(matrix, np.int64).reshape(-1, width), k)
                best.add(np.frombuffer(other_ids, np.int64), np.frombuffer(other_matrix, np.int64).reshape(-1, width))
        if best:
            yield best.result()

    found = (asked.join(candidates, ["width", "group"]).select("width", "block", "ids", "matrix", "other_ids", "other_matrix")
             .mapInArrow(run, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
