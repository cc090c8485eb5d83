"""Corpus jobs over a folder of tables: documents, labels, pages and
embeddings.  Each job applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geohazard.llm import (codec, divergence, fingerprints, language_id, packing, passages, periodic, personal_data,
                           quality_model, quality_rules, token_counts, vector_search, warc)
from geohazard.session import read_table


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return fingerprints.near_duplicates(read_table(spark, tables, "documents"))


def repeated_passages_job(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of every document without repeated passages: numbers of
    words and a digest of the words that are kept."""
    kept = passages.remove_repeated_passages(read_table(spark, tables, "documents"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def packed_sequences_job(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of a document lies in sequences of 2,048 tokens."""
    pieces = packing.packed_pieces(read_table(spark, tables, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality_job(spark: SparkSession, tables: str) -> DataFrame:
    """The quality network's score of every document."""
    return quality_model.score_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def encoded_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = codec.encode_decode(read_table(spark, tables, "documents"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def quality_rules_job(spark: SparkSession, tables: str) -> DataFrame:
    """The quality rules' figures and verdict for every document."""
    return quality_rules.judge(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def page_archives_job(spark: SparkSession, tables: str) -> DataFrame:
    """Web pages written to WARC archives and read back."""
    records = warc.archive_pages(read_table(spark, tables, "pages"), payloads=False)
    page = lambda c: F.regexp_extract(c, r"-?\d+$", 0).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))


def nearest_vectors_job(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector."""
    return vector_search.top_inner_products(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def token_counts_job(spark: SparkSession, tables: str, limit: int = 512) -> DataFrame:
    """Token counts, with a mark on documents beyond a context of 512."""
    counts = token_counts.token_counts(read_table(spark, tables, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_languages_job(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.predict_languages(read_table(spark, tables, "documents"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The stretches that repeat themselves in every document: their number,
    the longest one, and digests of all of them and of the text that is left."""
    found = periodic.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return (found.withColumn("m", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("m.before")).alias("start"), "m.length",
                    (-F.col("m.shorter")).alias("period"), F.expr("1000 * m.length div -m.shorter").alias("exponent_milli"),
                    digest(lines).alias("runs_sha256"), digest(F.col("text")).alias("collapsed_sha256")))


def source_divergence_job(spark: SparkSession, tables: str) -> DataFrame:
    """How the vocabulary of each source differs from the others in its
    language."""
    return divergence.source_divergence(read_table(spark, tables, "documents"))


def personal_data_job(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: how many spans of each kind the exact
    patterns find, a digest of them, and all spans with those that the model
    adds."""
    found = personal_data.personal_spans(read_table(spark, tables, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    exact = F.filter("spans", lambda s: ~s["added"])
    count = lambda kind: F.size(F.filter("spans", lambda s: ~s["added"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(exact).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
