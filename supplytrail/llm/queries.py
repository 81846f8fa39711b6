"""The corpus operators applied to whole tables, with their production settings.

Each function takes a session and a folder of ``<table>.parquet`` tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplytrail.jobs.common import run_folder
from supplytrail.llm import (
    centroids,
    curriculum,
    language_id,
    lattice,
    license_scan,
    line_frequency,
    merkle,
    phrases,
    simhash,
    substring_dedup,
    suffix_dedup,
    tree_bpe,
    warc,
)
from supplytrail.llm.text import words


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_definition(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the 50k byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def line_frequency_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return line_frequency.judge_documents(_documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from labelled ones."""
    return language_id.identify_languages(_documents(spark, tables_dir))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document the training mix takes, in order of its first use."""
    plan = curriculum.plan_mixture(_documents(spark, tables_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("position")
    ).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left of every document when passages seen earlier are taken out."""
    kept = substring_dedup.remove_repeated_passages(_documents(spark, tables_dir))
    words_left = F.encode(F.array_join(words(F.col("text")), " "), "UTF-8")
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2(words_left, 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes left of every document when strings that occur more than once are taken out."""
    kept = suffix_dedup.remove_repeated_strings(_documents(spark, tables_dir))
    return kept.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    groups = simhash.similar_groups(_documents(spark, tables_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document."""
    return license_scan.scan_licenses(_documents(spark, tables_dir))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return lattice.similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    encoded = tree_bpe.encode_texts(_documents(spark, tables_dir), tokenizer_definition())
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back through their index."""
    folder = run_folder(spark, "warc")
    index = warc.write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return warc.read_records(index, folder).select(
        "page_id",
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language that most stand together."""
    return phrases.mine_phrases(_documents(spark, tables_dir))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest centroid of every embedding after the clusters have settled."""
    return centroids.cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def text_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how alike they are."""
    prints = merkle.fingerprint_edits(_documents(spark, tables_dir))
    return prints.select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
        "edited_at",
    )
