"""A training corpus from raw documents, in five stages.

Toxic and poor documents go, and so do poor lines of the others; one of each group
of near copies stays, passages that repeat across documents are cut, and the rest
is packed into sequences.
Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalog.llm import ngram_join, packing, quality_rules, substring_dedup, toxicity
from metalog.llm.queries import read, vocabulary_path
from metalog.sinks.runs import materialize

#: Near copies share this percentage of their runs of this many words.
COPY_NGRAM, COPY_PERCENT = 5, 80


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not find toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_on_labels(docs, read(spark, base_dir, "labels")))


def drop_poor(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their menu, junk and boilerplate lines."""
    return quality_rules.keep_clean(docs, "text", "n_chars" if "n_chars" in docs.columns else None)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies."""
    groups = ngram_join.link_documents(docs, "doc_id", "text", COPY_NGRAM, COPY_PERCENT)
    return docs.join(groups.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those of which nothing is left go.

    A text that loses nothing stays as it is; in the others single spaces separate
    the words that are left.
    """
    cut = substring_dedup.remove_repeats(docs, "doc_id", "text")
    left = cut.where("n_removed = 0 OR n_removed < n_words")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept"))
    kinds = dict(docs.dtypes)
    own = {"text": text}
    if "n_chars" in kinds:
        own["n_chars"] = F.when(F.col("n_removed") == 0, F.col("row.n_chars")).otherwise(F.length("kept").cast(kinds["n_chars"]))
    return left.select(*(own.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of all documents with their ids and places in training sequences."""
    return packing.pack(docs, "doc_id", "text", vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("n-gram jaccard join", drop_near_copies),
    ("substring dedup", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result but the last is written before the next reads it."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
