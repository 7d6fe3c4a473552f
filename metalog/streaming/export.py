"""Streaming export and sync labels, kept current as extract rows land.

Each micro-batch appends its rows to the row state, then computes again only the
catalog objects of the (source_id, schema) pairs it touched: a late schemata
row can make a whole schema visible, a late column row can change one
relation's fields. The new objects replace those of the same pairs in the stored
export. Instance and database items depend only on the static source registry and
are built once. What a batch reads and writes thus depends on the pairs it touches,
not on all that has landed before.

After all input has been processed the stored export equals the batch
export over the whole input: every object is a function of the rows of its own
pair, and each pair was last computed after its last row arrived.

The sync labels follow the same pattern, computed again per batch for the names of
the touched pairs (before and after the batch) against the static stored
catalog; the first batch labels every stored name.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metalog import model
from metalog.operators import objects as obj
from metalog.operators import sync
from metalog.operators.joins import fits_broadcast, join_dimension
from metalog.sinks.keyed import KeyedTable
from metalog.sources.extracts import Extracts
from metalog.streaming import landing

STATE_COLUMNS = ["kind", "source_id", "schema_name", "table_name", "name", "parent_entry", "item"]
ROOT_KINDS = ("instance", "database")
PAIR_KINDS = ("schema", "table", "view")


def _empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], model.TABLE_SCHEMAS[name])


def _restrict(df: DataFrame, pairs: DataFrame, column: str, small: bool) -> DataFrame:
    keys = pairs.select("source_id", F.col("schema_name").alias(column))
    return join_dimension(df, keys, ["source_id", column], "left_semi", small=small)


def export_state(spark: SparkSession, state_root: str) -> KeyedTable:
    """The current export, found by source and schema; instances and databases have no schema."""
    schema = "kind string, source_id bigint, schema_name string, table_name string, name string, parent_entry string, item string"
    return KeyedTable(spark, f"{state_root}/export", schema, ("source_id", "schema_name"))


def sync_state(spark: SparkSession, state_root: str) -> KeyedTable:
    return KeyedTable(spark, f"{state_root}/sync", "name string, entry_type string, action string", ("name",))


def refresh_export(
    spark: SparkSession,
    state_root: str,
    sources: DataFrame,
    touched: DataFrame,
    epoch_id: int,
    profile: model.Profile | str = model.COMPAT,
) -> DataFrame | None:
    """Bring the stored export up to date; return what may have changed, or None for the first batch.

    The result has ``name`` and ``item`` of the touched pairs' objects, and a null ``item`` for
    each one that stood there before.
    """
    export = export_state(spark, state_root)
    first = export.last_step() < 0
    small = fits_broadcast(touched)
    rows = lambda name, column: _restrict(landing.read_rows(spark, state_root, name, touched), touched, column, small)
    ext = Extracts(
        sources=sources,
        schemata=rows("info_schemata", "schema_name"),
        tables=rows("info_tables", "table_schema"),
        columns=rows("info_columns", "table_schema"),
    )
    fresh = obj.export_rows(ext, profile, kinds=PAIR_KINDS).select(*STATE_COLUMNS)
    if first:
        roots = Extracts(sources, *(_empty(spark, name) for name in landing.EXTRACTS))
        fresh = fresh.unionByName(obj.export_rows(roots, profile, kinds=ROOT_KINDS).select(*STATE_COLUMNS))
    before = _restrict(export.read(touched), touched, "schema_name", small)
    export.replace(touched, fresh, epoch_id)
    if first:
        return None
    after = _restrict(export.read(touched), touched, "schema_name", small)
    return after.select("name", "item").unionByName(before.select("name", F.lit(None).cast("string").alias("item")))


def current_export(spark: SparkSession, state_root: str) -> DataFrame:
    """The stored export as (name, kind, parent_entry, item)."""
    return export_state(spark, state_root).read().select("name", "kind", "parent_entry", "item")


def stream_catalog_export(
    spark: SparkSession,
    landing_dir: str,
    sources: DataFrame,
    state_root: str,
    checkpoint_dir: str,
    profile: model.Profile | str = model.COMPAT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    on_batch=None,
) -> StreamingQuery:
    """Start the streaming export; progress lives in ``checkpoint_dir``.

    ``available_now`` processes what has landed and stops; otherwise the query
    keeps running. A restart with the same checkpoint resumes after the last
    committed batch.
    """
    def process(batch: DataFrame, epoch_id: int) -> None:
        stored = landing.append_batch(batch, state_root, epoch_id)
        # The few keys would otherwise be gathered from all the batch's rows each time.
        touched = landing.touched_schemas(stored).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            changed = refresh_export(spark, state_root, sources, touched, epoch_id, profile)
            if on_batch is not None:
                on_batch(changed, epoch_id)
        finally:
            touched.unpersist()

    writer = (
        landing.read_landing(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def refresh_sync(
    spark: SparkSession,
    state_root: str,
    stored_lines: DataFrame,
    scope: model.Scope,
    changed: DataFrame | None,
    epoch_id: int,
) -> None:
    """Label again the names that a batch may have changed: those of :func:`refresh_export`, all if there is none."""
    labels = sync_state(spark, state_root)
    everything = changed is None or labels.last_step() < 0
    exported = export_state(spark, state_root).read() if everything else changed.where("item IS NOT NULL")
    incoming = sync.check_scope(_scoped(exported), scope).where("in_scope").select("name", "item")
    if everything:
        labels.append(sync.sync_entries(incoming, stored_lines, scope).select("name", "entry_type", "action"), epoch_id)
        return
    names = changed.select("name").distinct()
    stored = join_dimension(stored_lines, names, "name", "left_semi")
    labels.replace(names, sync.sync_entries(incoming, stored, scope).select("name", "entry_type", "action"), epoch_id)


def _scoped(export_state: DataFrame) -> DataFrame:
    """Export state rows with the columns the scope check reads."""
    head = F.from_json("item", "struct<entry: struct<entry_type: string>, aspect_keys: array<string>>")
    return export_state.select(
        "name", "item", head["entry"]["entry_type"].alias("entry_type"), head["aspect_keys"].alias("aspect_keys")
    )


def current_sync(spark: SparkSession, state_root: str) -> DataFrame:
    return sync_state(spark, state_root).read()
