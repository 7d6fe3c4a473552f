"""The operators over the tables of a folder, with the settings used in production.

Each function takes a session and the folder's path and returns one result table.
Tokenizers are read from the folder that the environment variable TOKENIZER_DIR
names, which every executor must have.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    collocations,
    html_text,
    license_scan,
    ngram_join,
    packing,
    prefix_trie,
    quality_rules,
    secret_scan,
    substring_dedup,
    token_codec,
    token_counts,
    topk_search,
    toxicity,
)

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def licenses_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence mentions in every document, to keep restricted text out of a corpus."""
    return license_scan.scan_licenses(read(spark, base_dir, "documents"), "doc_id", "text")


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, to compare tokenizer versions."""
    return token_codec.round_trip_digests(read(spark, base_dir, "documents"), "doc_id", "text", vocabulary_path())


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document keeps once passages that an earlier one holds are gone."""
    cleaned = substring_dedup.remove_repeats(read(spark, base_dir, "documents").select("doc_id", "text"), "doc_id", "text")
    return cleaned.select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def token_counts_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, to plan a token budget."""
    return token_counts.count_tokens(read(spark, base_dir, "documents"), "doc_id", "text", vocabulary_path())


def text_of_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read(spark, base_dir, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    return html_text.extract_text(pages, "page", "html").select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out for testing."""
    return toxicity.score_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack(read(spark, base_dir, "documents"), "doc_id", "text", vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return quality_rules.judge(read(spark, base_dir, "documents"), "doc_id", "text")


def near_copies_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of nearly equal documents that each document belongs to."""
    return ngram_join.link_documents(read(spark, base_dir, "documents"), "doc_id", "text")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors, by exact inner product, of every twentieth vector."""
    vectors = topk_search.quantized(read(spark, base_dir, "embeddings"), "vec_id", "embedding")
    found = topk_search.search(vectors.where("id % 20 = 0"), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def secrets_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document, to keep them out of a corpus."""
    return secret_scan.scan_secrets(read(spark, base_dir, "documents"), "doc_id", "text")


def typical_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most typical phrases of each language, to spot boilerplate and names."""
    return collocations.collocations(read(spark, base_dir, "documents"), "text", "lang")


def shared_openings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Openings that conversations share, to plan a prefix cache."""
    turns = prefix_trie.number_turns(read(spark, base_dir, "conversations"))
    return prefix_trie.prefix_trie(prefix_trie.share_openings(turns))
