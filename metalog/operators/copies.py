"""Collapse repeated rows before a shuffle and expand them again afterwards.

Retried landings repeat rows, and one group of copies may be a large share of
a table. Grouping identical rows with a count pre-aggregates them map-side, so
the shuffle carries one row per distinct value per task. When an output must
list every copy again, ``expand_copies`` rebuilds them in bounded chunks spread
over many tasks instead of exploding a hot group inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 50_000


def count_copies(df: DataFrame, keys: list[str], name: str = "copies") -> DataFrame:
    """One row per distinct ``keys`` value (NULLs equal) with its number of rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def expand_copies(df: DataFrame, count_col: str = "copies", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times, chunk by chunk across tasks.

    A row with n copies becomes ceil(n / chunk) chunk rows, which are
    redistributed round-robin before each chunk is exploded, so no task emits
    more than ``chunk`` copies of one row.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    chunks = df.select(
        *cols,
        n,
        F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("int"))).alias("_chunk"),
    )
    size = F.least(F.lit(chunk), n - F.col("_chunk") * chunk).cast("int")
    spread = chunks.repartition(F.col("_chunk"), *cols)
    return spread.select(*cols, F.explode(F.array_repeat(F.lit(1), size)).alias("_one")).drop("_one")
