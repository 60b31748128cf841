"""Corpus jobs over the tables ``documents``, ``pages`` and ``embeddings``.

Each takes (spark, tables_dir) and returns one row per input row, or per piece
of one, with digests in place of long values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir, materialize, table
from . import (bpe, chunk_dedup, html_text, neighbours, packing, quality_model, quality_rules, simhash, suffix_dedup,
               token_counts, warc)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all pages in web archives and report every record as read back from them.

    (page_id, payload_bytes, payload_digest, record_type, refers_to).
    """
    pages = table(spark, tables_dir, "pages")
    records = warc.plan_revisits(pages, F.encode("html", "UTF-8"))
    archives = warc.write_archives(records, fresh_dir(spark, "archive"))
    return warc.read_chunks(archives, with_data=False).where("is_last").select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page: (page_id, url, text, n_chars)."""
    pages = table(spark, tables_dir, "pages")
    return html_text.extract(pages, html_text.fit_tag_weights(pages))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again: (doc_id, n_tokens, ids_sha256, decoded_sha256)."""
    return bpe.round_trip(table(spark, tables_dir, "documents"), bpe.default_tokenizer())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being junk or abusive, and whether it is kept: (doc_id, p_bad, kept)."""
    docs = table(spark, tables_dir, "documents")
    weights = quality_model.fit(docs, table(spark, tables_dir, "labels"))
    return quality_model.score(docs, weights).select("doc_id", "p_bad", (F.col("p_bad") <= 0.5).alias("kept"))


def repeated_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to passages found earlier: (doc_id, n_bytes, n_removed, n_spans, kept_sha256)."""
    return chunk_dedup.remove_repeats(table(spark, tables_dir, "documents")).drop("kept")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 tokens."""
    return packing.pack(table(spark, tables_dir, "documents"), bpe.default_tokenizer("word_bpe_49k.json"))


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to 100-byte strings found earlier: (doc_id, n_bytes, n_removed, n_spans, kept_sha256)."""
    return suffix_dedup.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text")).drop("kept", "row")


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more: (vec_id, n_links, component_id, kept)."""
    found = neighbours.near_duplicates(table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it and its source pass."""
    docs = table(spark, tables_dir, "documents")
    measured = materialize(quality_rules.measure(docs).select("doc_id", "source", "rules"))
    return quality_rules.judge(measured, judged=measured).select("doc_id", "rules.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with close fingerprints: (doc_id, fingerprint, component_id)."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_lengths(spark: SparkSession, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Length of every document, and whether it is over ``limit`` tokens: (doc_id, n_bytes, n_tokens, over_limit)."""
    found = token_counts.count_tokens(table(spark, tables_dir, "documents"), bpe.default_tokenizer())
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
