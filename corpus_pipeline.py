"""From raw documents to packed training sequences, in five stages.

Each stage reads what its predecessor wrote.  ``run`` applies them to the
documents table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geohazard.llm import fingerprints, packing, passages, quality_model, quality_rules
from geohazard.storage import stored
from geohazard.session import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality network predicts to be good."""
    return quality_model.good_documents(docs, read_table(spark, sf_dir, "labels"))


def rule_abiding_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return quality_rules.passing(docs, read_table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return fingerprints.distinct_documents(docs)


def documents_without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once from the texts."""
    cut = passages.cut_documents(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in cut.columns else cut


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and cut them into sequences of 2,048 tokens."""
    return packing.packed_pieces(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", rule_abiding_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", documents_without_repeats),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
