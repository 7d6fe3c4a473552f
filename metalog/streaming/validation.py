"""Streaming validation of landed column rows.

A verdict depends on more than the row: whether its relation row exists, and
whether another column of the same relation claims its position. A row whose
relation row lands later must not stay quarantined as ``no_relation``. So each
micro-batch appends its rows to the row state and recomputes the verdicts of
every relation triple it touched, from all rows of those triples seen so far;
the new verdicts replace those of these triples in the quarantine. After all input,
the quarantine equals the batch validation over the whole input.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metalog.operators import copies
from metalog.operators import relations as rel
from metalog.operators.joins import fits_broadcast, join_dimension
from metalog.plans.reports import column_verdicts
from metalog.sinks.keyed import KeyedTable
from metalog.streaming import landing

QUARANTINE_COLUMNS = [*rel.TRIPLE, "column_name", "ordinal_position", "reason"]


def quarantine(spark: SparkSession, state_root: str) -> KeyedTable:
    schema = (
        "source_id bigint, table_schema string, table_name string, column_name string, ordinal_position int, reason string"
    )
    return KeyedTable(spark, f"{state_root}/quarantine", schema, tuple(rel.TRIPLE))


def refresh_quarantine(
    spark: SparkSession, state_root: str, sources: DataFrame, touched: DataFrame, epoch_id: int
) -> None:
    """Compute the touched triples' verdicts again and put them into the quarantine."""
    small = fits_broadcast(touched)
    pairs = touched.select("source_id", F.col("table_schema").alias("schema_name")).distinct()
    rows = lambda name: join_dimension(landing.read_rows(spark, state_root, name, pairs), touched, rel.TRIPLE, "left_semi", small)
    verdicts = column_verdicts(sources, rows("info_tables"), rows("info_columns"))
    fresh = copies.expand_copies(verdicts.where(F.col("reason").isNotNull())).select(*QUARANTINE_COLUMNS)
    quarantine(spark, state_root).replace(touched, fresh, epoch_id)


def current_quarantine(spark: SparkSession, state_root: str) -> DataFrame:
    return quarantine(spark, state_root).read()


def stream_extract_validation(
    spark: SparkSession,
    landing_dir: str,
    sources: DataFrame,
    state_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming validation; progress lives in ``checkpoint_dir``."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        stored = landing.append_batch(batch, state_root, epoch_id)
        # The few keys would otherwise be gathered from all the batch's rows each time.
        touched = landing.touched_relations(landing.split_envelope(stored)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            refresh_quarantine(spark, state_root, sources, touched, epoch_id)
        finally:
            touched.unpersist()

    writer = (
        landing.read_landing(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
