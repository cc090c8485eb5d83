"""How the vocabulary of each source differs from other sources in a language.

One translate table lowers ASCII letters and blanks every ASCII character that
is no letter, so a text's terms are what bytes.split finds.  A Counter per
document feeds sparse counts per language, source and term.  From them each
source gets smoothed term frequencies in billionths, and two sources differ by
the triangular discrimination of theirs.  All arithmetic is on integers."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geohazard.llm import text as tx
from geohazard.storage import stored

LETTERS = b"abcdefghijklmnopqrstuvwxyz"
TERMS = bytes(c if c >= 128 or c in LETTERS else c + 32 if c + 32 in LETTERS and c < 97 else 32 for c in range(256))
STRIDE = 4 << 20        # bytes of a text that are split at once
HELD = 400_000          # terms that a task holds before it sends their counts
COUNTS = "lang string, source string, term string, docs long, n long"
COUNT_SCHEMA = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("docs", pa.int64()), ("n", pa.int64())])


def terms(text: bytes) -> Counter:
    """How often each term occurs in a text."""
    found = Counter()
    at = 0
    while at < len(text):
        end = at + STRIDE
        part = text[at:end].translate(TERMS)
        if end < len(text):         # cut after the last whole term
            cut = part.rfind(b" ") + 1
            while not cut:
                more = text[end:end + STRIDE].translate(TERMS)
                cut = len(part) + more.find(b" ") + 1 if b" " in more or not more else 0
                part, end = part + more, end + STRIDE
            part = part[:cut]
        found.update(part.split())
        at += len(part)
    return found


def _count(batches):
    """Rows of COUNTS, one or more per group and term.  A row without a term
    stands for the group itself."""
    groups: dict[tuple, tuple[Counter, Counter]] = {}
    held = 0

    def rows():
        for (lang, source), (n, docs) in groups.items():
            size = len(n) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size), pa.array([source] * size), pa.array([None, *n], pa.binary()).cast(pa.string()),
                 pa.array([0, *map(docs.__getitem__, n)], pa.int64()), pa.array([0, *n.values()], pa.int64())], schema=COUNT_SCHEMA)

    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.binary())):
            n, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            found = terms(text.as_py())
            held -= len(n)
            n.update(found)
            docs.update(found.keys())
            held += len(n)
            if held > HELD:
                yield from rows()
                groups, held = {}, 0
    yield from rows()


def kept_terms(docs: DataFrame, least_docs: int = 10) -> DataFrame:
    """Per language, the terms in at least ``least_docs`` of its documents,
    with their counts per source.  A row without a term lists all sources.

    The counts are dealt by language and term once; every later grouping uses
    that partitioning."""
    tx.bound_batches(docs.sparkSession)
    filled = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = (filled.mapInArrow(_count, COUNTS).repartition("lang", "term")
              .groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")))
    return (counts.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
            .where(F.col("term").isNull() | (F.col("docs") >= least_docs)))


def billionths(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10**9 * count / total), by long division, which stays exact
    where the product would overflow."""
    share, rest = np.zeros_like(count), count
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // total, rest * 1000 % total
    return share + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Frequencies:
    """Smoothed frequencies of kept terms; ``groups`` gives each language's
    number of terms and its sources with their total counts."""

    def __init__(self, groups: dict[str, tuple[int, list[str], np.ndarray]]):
        self.groups = groups

    def blocks(self, batch: pa.RecordBatch, cells: int = 1 << 20):
        """Language, its sources, a block of terms, their counts and their
        frequencies (terms by sources, the whole language last)."""
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in dict.fromkeys(langs):
            n_terms, sources, totals = self.groups[lang]
            place = {s: k for k, s in enumerate(sources)}
            rows = np.flatnonzero(langs == lang)
            step = max(1, cells // (len(sources) + 1))
            for at in range(0, len(rows), step):
                part = batch.take(pa.array(rows[at:at + step]))
                lists = part.column("sources")
                cell = lists.flatten()
                counts = np.zeros((len(part), len(sources) + 1), np.int64)
                row = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                counts[row, [place[s] for s in cell.field("source").to_pylist()]] = cell.field("n").to_numpy()
                counts[:, -1] = counts.sum(1)
                yield lang, sources, part.column("term"), counts, billionths(counts + 2, totals + 2 * n_terms)

    def pairs(self, batches):
        """Per pair of sources, the differences summed over a batch's terms."""
        for batch in batches:
            for lang, sources, _, _, p in self.blocks(batch):
                size = len(sources)
                for k in range(size):
                    sums = difference(p[:, k:k + 1], p[:, :-1]).sum(0)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * size), pa.array([sources[k]] * size), pa.array(sources), pa.array(sums)],
                                                     names=["lang", "source", "item", "value"])

    def typical(self, batches):
        """The terms that a source uses more than its language does."""
        for batch in batches:
            for lang, sources, term, counts, p in self.blocks(batch):
                row, k = np.nonzero((counts[:, :-1] > 0) & (p[:, :-1] > p[:, -1:]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(row), pa.string()), pa.array(sources).take(pa.array(k)), term.take(pa.array(row)),
                     pa.array(difference(p[row, k], p[row, -1]))], names=["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """lang, source, part, item, value and rank.

    Part ``pair`` compares each source with every other source of its language
    (item) over all terms that the language keeps; part ``term`` lists the
    ``top_terms`` terms that set the source apart from its whole language.
    Ranks start at 1 with the highest value; ties go to the item that is first
    in UTF-8 order.

    Reads lang, source and text of ``docs``; null counts as an empty string, a
    repeated row as one more document.  A source without terms is compared as
    well, and an empty table gives no row.  As the result holds every pair of
    sources, the totals per source, which all tasks get, are small beside it."""
    kept = stored(kept_terms(docs, least_docs), "term-counts")
    named = kept.where(F.col("term").isNotNull())
    cells = kept.select("lang", "term", F.explode("sources").alias("s"))
    totals = cells.groupBy("lang", F.col("s.source").alias("source")).agg(F.sum(F.when(F.col("term").isNotNull(), F.col("s.n")).otherwise(0)).alias("n"))
    sizes = {r.lang: r["count"] for r in named.groupBy("lang").count().collect()}
    groups: dict[str, tuple] = {}
    for r in totals.orderBy("lang", "source").collect():
        groups.setdefault(r.lang, (sizes.get(r.lang, 0), [], []))
        groups[r.lang][1].append(r.source)
        groups[r.lang][2].append(r.n)
    found = Frequencies({lang: (size, sources, np.array([*n, sum(n)], np.int64)) for lang, (size, sources, n) in groups.items()})
    schema = "lang string, source string, item string, value long"
    # pairs of languages without kept terms differ by 0
    every = totals.select("lang", "source").join(totals.select("lang", F.col("source").alias("item")), "lang")
    pairs = (named.mapInArrow(found.pairs, schema).unionByName(every.withColumn("value", F.lit(0).cast("long")))
             .where(F.col("source") != F.col("item")).groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = lambda part, name: part.withColumn("rank", F.row_number().over(order)).select(
        "lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
    return ranked(pairs, "pair").unionByName(ranked(named.mapInArrow(found.typical, schema), "term").where(F.col("rank") <= top_terms))
