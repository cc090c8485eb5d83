"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2 if isinstance(doc_id, str) else \
        F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int, longest: int = 1 << 15) -> list[tuple]:
    """At most ``most`` pairs (text, label) of documents that are not held
    out, picked by a hash of doc_id.

    Texts of more than ``longest`` bytes and rows without text or label are
    not learned from, so that the driver holds ``most * longest`` bytes at
    most.  Repeated ids count once."""
    ids = (labels.where(F.col(label).isNotNull() & ~held_out())
           .select(F.col("doc_id").cast("long").alias("_id"), F.col(label).alias("_label")).dropDuplicates(["_id"])
           .orderBy(F.xxhash64("_id"), "_id").limit(most))
    rows = (docs.where(F.octet_length("text").between(1, longest)).select("doc_id", "text")
            .join(F.broadcast(ids), F.col("doc_id") == F.col("_id")).dropDuplicates(["doc_id"])
            .select("_id", "text", "_label").collect())
    return [(r.text, r._label) for r in sorted(rows, key=lambda r: r._id)]
