"""From raw documents to token ids for training, in five stages.

Each stage is a function of a session, the documents the stage before kept, and the folder of the
tables. ``run`` writes the result of every stage, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplytrail.jobs.common import run_folder
from supplytrail.llm import curriculum, language_id, simhash, substring_dedup, tree_bpe
from supplytrail.llm.queries import tokenizer_definition


def drop_unidentified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that can be told."""
    return language_id.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with close SimHash fingerprints."""
    return simhash.keep_one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold."""
    return substring_dedup.keep_new_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, as often as the source weights ask for."""
    return curriculum.mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids``: token ids packed as little-endian 32-bit integers."""
    encoded = tree_bpe.encode_texts(docs, tokenizer_definition())
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language id", drop_unidentified),
    ("simhash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("source mixture", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
