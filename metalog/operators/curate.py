"""Curated current tables: landed extract rows merged without retried duplicates.

A landing retry repeats a row with a later ``landed_at``. A curated table keeps
one row per distinct row value (NULLs equal), with the first and last landing
time and the number of landed rows merged into it.

Merging is an upsert that a rerun cannot disturb. For each row the table also
keeps how many copies landed at which time, so batches may overlap or arrive in
any order: merging one again changes nothing, and a late one still counts. Each
merge writes a new table version (see ``metalog.sinks.runs``); the previous
version stays readable until the new one is published.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURATED_KEYS = {
    "info_schemata": ["source_id", "schema_name", "schema_owner", "captured_at"],
    "info_tables": ["source_id", "table_schema", "table_name", "table_type", "captured_at"],
    "info_columns": [
        "source_id", "table_schema", "table_name", "column_name", "ordinal_position", "data_type",
        "is_nullable", "column_default", "character_maximum_length", "udt_name", "captured_at",
    ],
}


def count_landings(landed: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with ``n`` copies per landing time, counted within each Arrow batch and so without a shuffle.

    A row may come back from many batches. What matters is that one landed very often no longer
    stands there once for each copy.
    """
    columns = [*keys, "landed_at"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(columns, use_threads=False).aggregate([([], "count_all")])
            yield from groups.select([*columns, "count_all"]).rename_columns([*columns, "n"]).to_batches()

    rows = landed.select(*columns)
    return rows.mapInArrow(count, ", ".join(f"{c} {t}" for c, t in rows.dtypes) + ", n bigint")


def merge_landed(current: DataFrame | None, landed: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert ``landed`` rows into the curated table ``current`` (None before the first merge).

    Where both sides know a landing time of a row, the larger number of copies holds.
    """
    counts = count_landings(landed, keys).withColumn("known", F.lit(None).cast("bigint"))
    if current is not None:
        known = current.select(*keys, F.explode("landings").alias("_l"))
        counts = counts.unionByName(known.select(*keys, "_l.landed_at", F.lit(None).cast("bigint").alias("n"), F.col("_l.n").alias("known")))
    # Placed by row value once, the rows serve both groupings: by landing time, then as a whole.
    per_time = counts.repartition(*keys).groupBy(*keys, "landed_at").agg(F.greatest(F.sum("n"), F.max("known")).alias("n"))
    return per_time.groupBy(*keys).agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.sum("n").cast("bigint").alias("copies"),
        F.sort_array(F.collect_list(F.struct("landed_at", "n"))).alias("landings"),
    )
