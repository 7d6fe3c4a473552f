"""Counting tokens without keeping them.

Batches are cut by bytes, so that a run of long texts does not fill a task's
memory, and a long text is counted piece by piece, cut where no token can cross.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import bpe
from .columns import keyed_text, per_text

#: Tokens beyond which a document does not fit a short context.
TOKEN_LIMIT = 512


def count_tokens(docs: DataFrame, key: str, text: str, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for each row.

    A null or empty text has 0 of both. Repeated rows are counted each.
    """

    def make():
        encoder = bpe.load(vocabulary)
        return lambda t: (sum(map(len, encoder.encode(t))) // 4,)

    source = keyed_text(docs, key, text)
    key_type = source.schema["key"].dataType
    sized = source.select(F.struct("key", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n")).alias("key"), "text")
    counts = per_text(sized, "n_tokens long", make)
    return counts.select(
        F.col("key.key").cast(key_type).alias(key),
        F.col("key.n").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
