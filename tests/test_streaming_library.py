"""The streaming export over a hand-built landing zone: late schema rows, then a restart."""

from __future__ import annotations

from collections import Counter

from catalog_rows import shop
from metalog.operators import objects as obj
from metalog.sinks import runs
from metalog.streaming import export as stream_export
from metalog.streaming import landing as landed
from metalog.streaming import validation


def test_late_schema_rows_reach_the_export_after_restart(spark):
    ext = shop(spark)
    work = f"{runs.job_root(spark, 'stream-library-check')}/{runs.new_run_id()}"
    landing, state, ckpt = f"{work}/landing", f"{work}/state", f"{work}/checkpoint"

    # First landing: relations and columns, but no schemata yet.
    ext.tables.coalesce(1).write.parquet(f"{landing}/info_tables")
    ext.columns.coalesce(1).write.parquet(f"{landing}/info_columns")
    ext.schemata.limit(0).coalesce(1).write.parquet(f"{landing}/info_schemata")
    stream_export.stream_catalog_export(spark, landing, ext.sources, state, ckpt).awaitTermination()
    early = {r.kind for r in stream_export.current_export(spark, state).collect()}
    assert early == {"instance", "database"}

    # The schema rows land late; the restarted query picks them up from its checkpoint.
    ext.schemata.coalesce(1).write.mode("append").parquet(f"{landing}/info_schemata")
    stream_export.stream_catalog_export(spark, landing, ext.sources, state, ckpt).awaitTermination()
    got = Counter(r.item for r in stream_export.current_export(spark, state).collect())
    want = Counter(r.item for r in obj.export_rows(ext).select("item").collect())
    assert got == want


def test_a_replayed_batch_gives_each_verdict_once(spark):
    ext = shop(spark)
    state = f"{runs.job_root(spark, 'replay-check')}/{runs.new_run_id()}/state"
    orphans = ext.columns.where("table_name = 'orders'")
    parts = {"info_schemata": ext.schemata, "info_tables": ext.tables.limit(0), "info_columns": orphans}
    touched = landed.touched_relations(parts)

    def quarantined() -> Counter:
        return Counter(map(tuple, validation.current_quarantine(spark, state).select(*validation.QUARANTINE_COLUMNS).collect()))

    landed.append_rows(parts, state, 0)
    landed.append_rows(parts, state, 0)  # stopped before the verdicts, so the batch comes again
    validation.refresh_quarantine(spark, state, ext.sources, touched, 0)
    once = quarantined()
    assert len(once) == orphans.count() and set(once.values()) == {1}
    validation.refresh_quarantine(spark, state, ext.sources, touched, 0)  # stopped before the stream's own commit
    assert quarantined() == once


def test_a_batch_is_read_once(spark):
    """Its source may be slow or large; what else is asked about the batch comes from the stored rows."""
    ext = shop(spark)
    state = f"{runs.job_root(spark, 'read-once-check')}/{runs.new_run_id()}/state"
    batch = landed.envelope({"info_schemata": ext.schemata, "info_tables": ext.tables, "info_columns": ext.columns})
    read = spark.sparkContext.accumulator(0)

    def counted(rows):
        for part in rows:
            read.add(part.num_rows)
            yield part

    source = batch.mapInArrow(counted, batch.schema)
    touched = landed.touched_schemas(landed.append_batch(source, state, 0))
    stream_export.refresh_export(spark, state, ext.sources, touched, 0)
    again = landed.touched_schemas(landed.append_batch(source, state, 0))  # a replay finds the same keys
    assert Counter(again.collect()) == Counter(landed.touched_schemas(batch).collect())
    assert read.value == batch.count()
    got = Counter(r.item for r in stream_export.current_export(spark, state).collect())
    assert got == Counter(r.item for r in obj.export_rows(ext).select("item").collect())
