"""Joins against dimension-sized tables, broadcast only behind a size check.

The source registry and the user-schema list grow with the number of
registered databases, not with their columns, so they are normally tiny next to
the column extract. A broadcast keeps the large side from shuffling at all, and
it also sidesteps key skew: one warehouse source may hold a large share of all
column rows, and a shuffle on ``source_id`` would send all of it to one task.

The size is proven before broadcasting: the dimension is counted, which moves one
number per task, and broadcast only when it fits.
Beyond the cap the plan falls back to an ordinary shuffle join, where adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row cap for broadcasting a dimension; rows here are a handful of short strings.
DEFAULT_BROADCAST_ROWS = 200_000
BROADCAST_ROWS_CONF = "spark.metalog.broadcastMaxRows"


def broadcast_cap(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; each task sends only its count."""
    cap = broadcast_cap(df) if max_rows is None else max_rows
    return df.count() <= cap


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only if its row count is proven small.

    ``small`` passes a proof already made, for instance by counting the base
    table ``dim`` was filtered, projected or de-duplicated from (such steps
    never add rows); when omitted, ``dim`` itself is counted.
    """
    if small is None:
        small = fits_broadcast(dim)
    if small:
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)


def prefilter_by_dimension(
    fact: DataFrame, dim: DataFrame, on: str | list[str], small: bool | None = None
) -> DataFrame:
    """Semi-join ``fact`` to ``dim`` only when it costs no shuffle of ``fact``.

    Used to shed rows early when a later join enforces the same condition
    anyway; beyond the cap it returns ``fact`` unchanged.
    """
    if small is None:
        small = fits_broadcast(dim)
    if small:
        return fact.join(F.broadcast(dim), on, "left_semi")
    return fact
