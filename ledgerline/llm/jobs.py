"""Corpus jobs over a folder of tables, with the parameters of a standard run.

Each job takes (spark, tables_dir), applies one operation to its whole table
and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (alignment, bpe, exact_dedup, html_text, mixing, passages, quality, sharding, simhash,
                            token_counts, token_files, warc, whitening)
from ledgerline.sources.tables import table_path

#: Weights of the sources in turn, by code point of their names.
SOURCE_WEIGHTS = (5, 2, 1)

SHINGLE_WORDS = 3
MAX_BITS = 2

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

#: Closes each document in token files.
END_ID = 2

SHARDS = 16

#: Tokens that fit into a training sequence.
SEQUENCE_TOKENS = 1024

#: Whitened components kept of each embedding.
COMPONENTS = 8


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "pages"))


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "embeddings"))


def tokenizer_path(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words a weighted mix of all sources takes from each document."""
    return mixing.mix_report(documents(spark, tables_dir), mixing.repeating_weights(SOURCE_WEIGHTS)).select(
        "doc_id", "size", "source_size", "target", "taken")


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, exactly or nearly."""
    return passages.shared_passages(documents(spark, tables_dir))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(documents(spark, tables_dir), shingle_words=SHINGLE_WORDS, max_bits=MAX_BITS)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays."""
    return exact_dedup.exact_duplicates(documents(spark, tables_dir))


def token_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in the corpus's token files, as read back from them."""
    return token_files.token_file_report(documents(spark, tables_dir), tokenizer_path(TOKENIZER_FILE), END_ID)


def assign_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document along a curve through source, language and size."""
    return sharding.assign_shards(documents(spark, tables_dir), SHARDS)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    return quality.quality_report(documents(spark, tables_dir))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    return bpe.round_trip(documents(spark, tables_dir), tokenizer_path(RANK_FILE))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record of each page in web archives, as read back from them."""
    return warc.archive_pages(pages(spark, tables_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_text(pages(spark, tables_dir))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document."""
    return alignment.alignment_report(documents(spark, tables_dir), tokenizer_path(TOKENIZER_FILE),
                                      tokenizer_path(PIECE_FILE))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first whitened components of each embedding."""
    found = whitening.whiten(embeddings(spark, tables_dir), COMPONENTS)
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for a training sequence."""
    return token_counts.count_tokens(documents(spark, tables_dir), tokenizer_path(TOKENIZER_FILE), SEQUENCE_TOKENS)
