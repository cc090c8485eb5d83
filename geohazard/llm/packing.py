"""Packing of tokenized documents into sequences of a fixed length.

The documents' tokens are concatenated and cut.  A first pass tokenizes and
stores every document with its offset in its partition.  Prefix sums over the
partitions' token totals, one row each, turn these into offsets in the whole
concatenation; windows of the sequence length then cut it.  Only windows at
partition boundaries hold records of two partitions, and only the last
sequence can have padding."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geohazard.llm import text as tx
from geohazard.llm.codec import codec, id_column
from geohazard.storage import stored


def packed_pieces(docs: DataFrame, length: int = 2048, vocabulary: str | None = None, end_id: int = 1) -> DataFrame:
    """Cut documents into pieces that fill sequences of ``length`` tokens.

    A document's tokens are its text's ids, as the tokenizers library gives
    them without added tokens, then ``end_id``; a null or empty
    text has that id alone.  ``vocabulary`` is the path of a tokenizers file
    that drops white space, readable on all executors; it defaults to
    word_bpe_49k.json in TOKENIZER_DIR.  Reads doc_id and text.

    Returns one row per piece: doc_id, start (the document's tokens before
    it), length, ids (binary, little-endian 32-bit integers), doc_tokens,
    sequence_id and offset (its place in that sequence).  Each token lies in
    exactly one piece.  Repeated rows are packed as often as they occur."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches):
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, end, data, offsets in tx.slices(batch.column(1)):
                ids, sizes = codec(path).encode(data, offsets)
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
                offsets = before + np.cumsum(sizes) - sizes
                before += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(np.full(len(sizes), part, np.int32)),
                     pa.array(offsets), pa.array(sizes), id_column(ids, sizes)],
                    names=["doc_id", "part", "before", "tokens", "ids"])

    tx.bound_batches(docs.sparkSession)
    encoded = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, part int, before long, tokens long, ids binary"), "tokens")
    totals = encoded.groupBy("part").agg(F.max(F.col("before") + F.col("tokens")).alias("total"))
    # one row for each partition that had documents
    bases = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    at = F.col("at")

    def piece(n):
        start = F.greatest(n * length - at, F.lit(0))
        size = F.least((n + 1) * length - at, F.col("tokens")) - start
        ids = F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int"))
        return F.struct(start.alias("start"), size.alias("length"), ids.alias("ids"), n.alias("sequence_id"),
                        (at + start - n * length).alias("offset"))

    windows = F.sequence(F.floor(at / length), F.floor((at + F.col("tokens") - 1) / length))
    return (encoded.join(F.broadcast(bases), "part").withColumn("at", F.col("base") + F.col("before"))
            .select("doc_id", "tokens", F.transform(windows, piece).alias("pieces"))
            .select("doc_id", F.col("tokens").alias("doc_tokens"), F.explode("pieces").alias("p"))
            .select("doc_id", "p.start", "p.length", "p.ids", "doc_tokens", "p.sequence_id", "p.offset"))


def sequences(pieces: DataFrame, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """The packed sequences: sequence_id, ids (binary, ``length`` 32-bit
    integers, padded with ``pad_id``) and doc_ids in order."""
    whole = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id"))).alias("p"))
    ids = F.aggregate("p", F.lit(b""), lambda out, p: F.concat(out, p["ids"]))
    padding = F.lit(pad_id.to_bytes(4, "little") * length)
    return whole.select("sequence_id", F.substring(F.concat(ids, padding), 1, 4 * length).alias("ids"),
                        F.transform("p", lambda p: p["doc_id"]).alias("doc_ids"))
