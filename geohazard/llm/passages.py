"""Removal of passages that repeat within or across documents.

A passage is a window of consecutive words.  Every word that lies in a window
whose word sequence also begins anywhere else in the corpus is removed.

Hashing each window of each document would shuffle one row per word.  Anchors
shuffle a fraction of that: short windows are hashed only where the word
position modulo a period lies in a difference cover.  For any two positions a
difference cover has an offset at which both are covered, so two equal long
windows always share an equal anchor at the same offset.  Anchors that occur
twice are then extended: only windows round them are hashed in full, and the
windows that occur twice are removed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geohazard.llm import text as tx

# Period -> difference cover: every residue is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

PLACES = "key long, doc_id long, place int"
PLACE_SCHEMA = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int32())])


def period_for(window: int) -> int:
    """The longest period that leaves anchors of at least a third of the
    window, so that few short phrases become anchors."""
    return max(p for p in COVERS if window - p + 1 >= max(1, window // 3))


def _places(keys: list, ids: list, places: list) -> Iterator[pa.RecordBatch]:
    """Rows for hashes found in one batch.  A hash that the batch holds more
    than once is known to repeat: its places are marked (bitwise complement),
    and all but one get a key of their own.  So a hash is sent once per batch
    however often it occurs, and no key gathers an unbounded group."""
    if not keys:
        return
    key, doc, place = np.concatenate(keys), np.concatenate(ids), np.concatenate(places).astype(np.int32)
    order = np.argsort(key)
    again = np.zeros(len(key) + 1, bool)
    again[1:-1] = key[order[1:]] == key[order[:-1]]
    # rows stay in the documents' order, in which they compress well
    rest, known = np.empty((2, len(key)), bool)
    rest[order], known[order] = again[:-1], again[:-1] | again[1:]
    key[rest] = tx.mix(tx.mix(doc[rest].astype(np.uint64)) + place[rest].astype(np.uint64))
    place[known] = ~place[known]
    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(doc), pa.array(place)], schema=PLACE_SCHEMA)


def _anchors(window: int):
    period = period_for(window)
    length = window - period + 1
    cover = np.isin(np.arange(period), COVERS[period])

    def run(batches):
        for batch in batches:
            found = [], [], []
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, end, data, offsets in tx.slices(batch.column(1)):
                starts, ends, first = tx.word_spans(data, offsets)
                hashes = tx.window_hashes(tx.word_hashes(data, starts, ends), length)
                rows = tx.row_of(first)[:len(hashes)]
                place = np.arange(len(hashes)) - first[rows]
                n_words = np.diff(first)[rows]
                at = np.flatnonzero(cover[place % period] & (place + length <= n_words) & (n_words >= window))
                for out, values in zip(found, (hashes[at], ids[row:end][rows[at]], place[at])):
                    out.append(values)
            yield from _places(*found)

    return run


def _windows(window: int):
    """Hash the windows that contain a repeated anchor."""
    period = period_for(window)

    def run(batches):
        for batch in batches:
            found = [], [], []
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            anchors = batch.column("places")
            for row, end, data, offsets in tx.slices(batch.column(1)):
                part = anchors.slice(row, end - row)
                counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                if not counts.sum():
                    continue
                starts, ends, first = tx.word_spans(data, offsets)
                anchor = part.flatten().to_numpy(zero_copy_only=False) + np.repeat(first[:-1], counts)
                low = np.maximum(anchor - period + 1, np.repeat(first[:-1], counts))
                edges = np.bincount(low, minlength=len(starts) + 1) - np.bincount(anchor + 1, minlength=len(starts) + 1)
                rows = tx.row_of(first)
                fits = np.arange(len(starts)) + window <= first[1:][rows]
                at = np.flatnonzero((np.cumsum(edges)[:len(starts)] > 0) & fits)
                if len(at):
                    hashes = tx.window_hashes(tx.word_hashes(data, starts, ends), window)
                    for out, values in zip(found, (hashes[at], ids[row:end][rows[at]], at - first[:-1][rows[at]])):
                        out.append(values)
            yield from _places(*found)

    return run


def _repeated(places: DataFrame, gather) -> DataFrame:
    """Per document, the places whose key occurs more than once."""
    count = F.count(F.lit(1)).over(Window.partitionBy("key"))
    return (places.withColumn("n", count).where((F.col("n") > 1) | (F.col("place") < 0))
            .select("doc_id", F.when(F.col("place") < 0, F.bitwise_not("place")).otherwise(F.col("place")).alias("place"))
            .groupBy("doc_id").agg(gather("place").alias("places")))


def _without(window: int):
    def run(batches):
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for row, end, data, offsets in tx.slices(batch.column(1)):
                part = batch.column("places").slice(row, end - row)
                counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                starts, ends, first = tx.word_spans(data, offsets)
                places = part.flatten().to_numpy(zero_copy_only=False) + np.repeat(first[:-1], counts)
                gone = tx.covered(places, window, len(starts))
                removed = np.concatenate([[0], np.cumsum(gone)])
                n_words.append(np.diff(first))
                n_removed.append(np.diff(removed[first]))
                # a removed word takes the white space after it along
                nexts = np.append(starts[1:], len(data))
                nexts[first[1:][np.diff(first) > 0] - 1] = offsets[1:][np.diff(first) > 0]
                for k in range(end - row):
                    a, b = first[k], first[k + 1]
                    body = data[offsets[k]:offsets[k + 1]]
                    if removed[b] > removed[a]:
                        cut = np.zeros(len(body) + 1, np.int64)
                        edge = np.flatnonzero(np.diff(np.concatenate([[0], gone[a:b], [0]])))
                        np.add.at(cut, starts[a:b][edge[::2]] - offsets[k], 1)
                        np.subtract.at(cut, nexts[a:b][edge[1::2] - 1] - offsets[k], 1)
                        body = body[np.cumsum(cut)[:-1] == 0]
                    texts.append(body.tobytes())
            texts = pa.array(texts, pa.binary()).cast(pa.string())
            missing = batch.column(1).is_null()
            texts = pa.compute.if_else(missing, pa.scalar(None, pa.string()), texts)
            cat = lambda parts: np.concatenate(parts or [np.zeros(0)]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(2), texts, pa.array(cat(n_words)), pa.array(cat(n_removed)),
                                              *batch.columns[3:-1]],
                                             names=["doc_id", "text", "n_words", "n_removed", *batch.schema.names[3:-1]])

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 35, carried: str | None = None) -> DataFrame:
    """Cut passages of ``window`` or more words that also occur elsewhere.

    Takes doc_id and text, and a column named by ``carried`` that is handed
    on; others stay unread.  Returns doc_id, text without the repeated
    passages (other white space as it was), n_words and n_removed.  All
    occurrences of a passage go, the first one included, also within one
    document.  A null text stays null with no words; texts of fewer than
    ``window`` words are never cut.  A repeated row counts as one more copy,
    and both rows are cut alike.

    Places are sent with doc_id, which compresses well.  Where some doc_id is
    null or repeated, a hash of the row takes its part."""
    tx.bound_batches(docs.sparkSession)
    unclear = docs.groupBy("doc_id").count().where(F.col("doc_id").isNull() | (F.col("count") > 1))
    unique = unclear.isEmpty()
    row = F.col("doc_id").cast("long") if unique else F.xxhash64("doc_id", "text")
    # equal rows share a hash, and a set keeps their places from piling up
    gather = F.collect_list if unique else F.collect_set
    docs = docs.select(row.alias("doc_id"), "text", F.col("doc_id").cast("long").alias("own_id"), *([carried] if carried else []))
    anchors = _repeated(docs.mapInArrow(_anchors(window), PLACES), gather)
    # left joins on both sides keep one and the same exchange of the texts
    windows = docs.join(anchors, "doc_id", "left").mapInArrow(_windows(window), PLACES)
    rest = f", {carried} {docs.schema[carried].dataType.simpleString()}" if carried else ""
    return docs.join(_repeated(windows, gather), "doc_id", "left").mapInArrow(
        _without(window), "doc_id long, text string, n_words long, n_removed long" + rest)


def cut_documents(docs: DataFrame, window: int = 35) -> DataFrame:
    """Documents with the same columns, their texts without repeated
    passages.  A document stays, if need be with an empty text."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    cut = remove_repeated_passages(docs.select("doc_id", "text", row), window, "row")
    return cut.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
