"""File order of the export and gap-free numbering in that order.

The export's file order is: each instance first, followed by everything below
it; per database its own row, then all its schema rows, then for each schema its
tables followed by its views. That order is a plain sort key, so the global
sort is a distributed range-partitioned sort.

Positions 1..n are assigned without funnelling rows through one task: the
sorted rows are stored once in the checkpoint folder, each partition's
row count is taken (one row per partition), prefix sums of those counts give
each partition its offset, and a row's position is its partition's offset plus
its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metalog import model
from metalog.operators.objects import IDENTITY, TARGET
from metalog.sinks.runs import materialize


def level() -> Column:
    expr = None
    for kind, depth in model.LEVELS.items():
        cond = F.col("kind") == kind
        expr = F.when(cond, F.lit(depth)) if expr is None else expr.when(cond, F.lit(depth))
    return expr.cast("int")


def hierarchy_sort_key() -> list[Column]:
    kind = F.col("kind")
    section = F.when(kind == "database", 0).when(kind == "schema", 1).otherwise(2)
    return [
        *[F.col(c) for c in TARGET],
        F.col("host"),
        F.when(kind == "instance", 0).otherwise(1),
        F.col("source_id"),
        section,
        F.col("schema_name"),
        F.when(kind == "view", 1).otherwise(0),
        F.col("table_name"),
    ]


def number_consecutively(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (ties broken arbitrarily but consistently).

    The global sort samples its input to choose range boundaries, then sorts
    it. Both passes share the input's upstream shuffle outputs, so only the
    last stage runs twice; storing or caching the input first measured slower.
    """
    ordered = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_rid"),
    )
    # Stored once, with each row's partition and index as columns, so the counts and
    # the numbering see the same rows.
    ordered = materialize(ordered, "ordered")
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a size bound that holds at any data volume.
    numbered = ordered.join(F.broadcast(offsets), "_pid")
    index_in_partition = F.col("_rid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return numbered.select(
        "*", (F.col("_offset") + index_in_partition + F.lit(1)).cast("bigint").alias(name)
    ).drop("_pid", "_rid", "_offset")


def hierarchy_order(objects: DataFrame) -> DataFrame:
    """Objects with ``level`` and their 1-based ``position`` in file order."""
    with_level = objects.select("*", level().alias("level"))
    return number_consecutively(with_level, hierarchy_sort_key())


def hierarchy_order_rows(objects: DataFrame) -> DataFrame:
    return hierarchy_order(objects.select(*IDENTITY))
