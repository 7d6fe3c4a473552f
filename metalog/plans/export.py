"""Export jobs: landed metadata in, catalog import items out.

Each job reads the extract tables under ``base_dir`` (any Hadoop URI holding
``{table}.parquet`` datasets, or ``Extracts`` from another source), builds one plan for all registered databases and,
where the job produces import files, writes them as a new published run under
its output root (see ``metalog.sinks.runs``) and returns what was written, read
back from the files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalog import model
from metalog.functions import aspects
from metalog.functions import identifiers as ids
from metalog.operators import objects as obj
from metalog.operators import order
from metalog.operators import relations as rel
from metalog.operators import schemas as sch
from metalog.sinks import jsonl, runs
from metalog.sources.extracts import Extracts, load_extracts, read_table

EXPORT_COLUMNS = ["name", "kind", "parent_entry", "item"]


def export_items(
    spark: SparkSession,
    base_dir: str,
    profile: model.Profile | str = model.COMPAT,
    schema_key: str = model.SCHEMA_ASPECT_KEY,
) -> DataFrame:
    """The export's rows (name, kind, parent_entry, item) without writing anything."""
    return obj.export_rows(load_extracts(spark, base_dir), profile, schema_key).select(*EXPORT_COLUMNS)


def write_export(items: DataFrame, root: str) -> DataFrame:
    """Write items as JSON Lines to a new run of ``root``; return the rows read back."""
    path = jsonl.write_jsonl(items, root, column="item")
    return jsonl.item_heads(jsonl.read_jsonl(items.sparkSession, path))


def catalog_export(
    spark: SparkSession,
    base_dir: str,
    profile: model.Profile | str = model.COMPAT,
    output_root: str | None = None,
    schema_key: str = model.SCHEMA_ASPECT_KEY,
) -> DataFrame:
    """Export every registered database's objects as import items and write them as JSON Lines."""
    profile = model.as_profile(profile)
    job = "catalog_export" if profile == model.COMPAT else f"catalog_export_{profile.name}"
    root = output_root or runs.job_root(spark, job)
    return write_export(export_items(spark, base_dir, profile, schema_key), root)


def catalog_export_corrected(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """The export with schema parents, view parents, long type names and the schema filter fixed."""
    return catalog_export(spark, base_dir, model.CORRECTED, output_root)


def _restrict_to_source(ext: Extracts, source_id: int) -> Extracts:
    """All four extracts filtered to one source; the filter reaches the Parquet scans."""
    cond = F.col("source_id") == F.lit(source_id)
    return Extracts(
        sources=ext.sources.where(cond),
        schemata=ext.schemata.where(cond),
        tables=ext.tables.where(cond),
        columns=ext.columns.where(cond),
    )


def single_database_export(
    spark: SparkSession,
    base_dir: str,
    source_id: int = 1,
    output_root: str | None = None,
    profile: model.Profile | str = model.COMPAT,
) -> DataFrame:
    """Export one registered database into its own import folder.

    Fails, writing nothing, when ``source_id`` is not registered.
    """
    ext = _restrict_to_source(load_extracts(spark, base_dir), source_id)
    if ext.sources.limit(1).count() == 0:
        raise ValueError(f"source_id {source_id} is not registered in db_sources")
    root = output_root or runs.job_root(spark, f"single_database_export/source_id={source_id}")
    items = obj.export_rows(ext, profile).select(*EXPORT_COLUMNS)
    return write_export(items, root)


def export_per_entry_group(
    spark: SparkSession, base_dir: str, output_root: str | None = None,
    profile: model.Profile | str = model.COMPAT,
) -> DataFrame:
    """Write one JSON Lines folder per target entry group and count what each holds.

    One distributed write partitions the items by target; each folder
    ``target_project=../target_location=../entry_group=..`` holds only the
    items of that group. Items are gathered by target first, so that a task
    writes few files; Spark splits a target that is too large for one task.
    """
    root = output_root or runs.job_root(spark, "export_per_entry_group")
    items = obj.export_rows(load_extracts(spark, base_dir), profile)
    out = items.select(F.col("item").alias("value"), *obj.TARGET).hint("rebalance", *obj.TARGET)
    run_id = runs.new_run_id()
    path = runs.run_path(root, run_id)
    out.write.mode("errorifexists").partitionBy(*obj.TARGET).option("lineSep", "\n").text(path)
    runs.publish(spark, root, run_id)
    back = spark.read.schema(
        "value string, target_project string, target_location string, entry_group string"
    ).text(path)
    kind = F.regexp_extract(
        F.get_json_object("value", "$.entry.entry_type"), r"-(instance|database|schema|table|view)$", 1
    )
    return back.groupBy(*obj.TARGET).agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(kind == "table", 1)).alias("tables"),
        F.count(F.when(kind == "view", 1)).alias("views"),
    )


def catalog_export_ordered_file(
    spark: SparkSession, base_dir: str, output_root: str | None = None,
    profile: model.Profile | str = model.COMPAT,
) -> DataFrame:
    """Write the export as exactly one file in hierarchy order; rows carry their line number.

    The lines are sorted by many tasks. The one task that writes the file only reads their ranges in
    turn, so it never holds all lines, and it stops if a line is not in its place.
    """
    root = output_root or runs.job_root(spark, "catalog_export_ordered_file")
    items = obj.export_rows(load_extracts(spark, base_dir), profile)
    numbered = order.hierarchy_order(items.select(*obj.IDENTITY, "name", "item")).select("position", "name", "kind", "item")
    ranges = numbered.select("position", "item").orderBy("position").persist(StorageLevel.DISK_ONLY)
    try:
        ranges.count()  # sorts and keeps every range; otherwise the writing task would do it
        in_place = F.monotonically_increasing_id() + 1 == F.col("position")
        line = F.when(in_place, F.col("item")).otherwise(F.raise_error(F.lit("a line is out of order")))
        jsonl.write_jsonl(ranges.coalesce(1).select(line.alias("item")), root)
    finally:
        ranges.unpersist()
    return numbered


def catalog_export_ordered_parts(
    spark: SparkSession, base_dir: str, output_root: str | None = None,
    profile: model.Profile | str = model.COMPAT,
) -> DataFrame:
    """Write the export in hierarchy order as many files, and say what each file holds.

    Every task writes one range of the order. Read by name, the files give the same
    lines in the same order as the one file of :func:`catalog_export_ordered_file`.
    """
    root = output_root or runs.job_root(spark, "catalog_export_ordered_parts")
    items = obj.export_rows(load_extracts(spark, base_dir), profile).select(*obj.IDENTITY, "item")
    path = jsonl.write_jsonl(items.orderBy(*order.hierarchy_sort_key()), root)
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.get_json_object("value", "$.entry.name").alias("name"),
    )
    at = F.struct("block", "place")
    return lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("items"), F.min_by("name", at).alias("first_name"), F.max_by("name", at).alias("last_name")
    )


def jsonl_sink(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the serialised items to a folder and return the lines read back."""
    root = output_root or runs.job_root(spark, "jsonl_sink")
    path = jsonl.write_jsonl(export_items(spark, base_dir), root, column="item")
    return jsonl.read_jsonl(spark, path)


def serialize_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each import item as one line of JSON text."""
    return export_items(spark, base_dir).select("name", F.col("item").alias("line"))


# --- the export's building blocks, one object table at a time -----------------------


def _objects(spark: SparkSession, base_dir: str, kinds: tuple[str, ...] = model.KINDS) -> DataFrame:
    return obj.catalog_objects(load_extracts(spark, base_dir), model.COMPAT, kinds)


def union_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """All five kinds of catalog objects as one flat table."""
    return _objects(spark, base_dir).select(*obj.IDENTITY)


def hierarchy_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every object numbered in file order, with its level in the hierarchy."""
    return order.hierarchy_order_rows(_objects(spark, base_dir))


def resource_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return _objects(spark, base_dir).select(*obj.IDENTITY, ids.resource_name().alias("name"))


def qualified_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return _objects(spark, base_dir).select(
        *obj.IDENTITY, ids.qualified_name().alias("fully_qualified_name")
    )


def parent_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parents under the established rule and under the corrected rule."""
    return _objects(spark, base_dir).select(
        *obj.IDENTITY,
        ids.parent_entry(model.COMPAT).alias("parent_entry"),
        ids.parent_entry(model.CORRECTED).alias("parent_entry_corrected"),
    )


def entry_type_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return _objects(spark, base_dir).select(*obj.IDENTITY, ids.entry_type_path().alias("entry_type"))


def aspect_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return _objects(spark, base_dir).select(
        *obj.IDENTITY, ids.marker_key().alias("marker_key"), ids.aspect_keys().alias("aspect_keys")
    )


def entry_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return _objects(spark, base_dir).select(*obj.IDENTITY, aspects.entry_source().alias("entry_source"))


def marker_aspect(spark: SparkSession, base_dir: str) -> DataFrame:
    return _objects(spark, base_dir).select(
        *obj.IDENTITY, F.to_json(aspects.marker_aspect()).alias("aspect")
    )


def merge_aspects(spark: SparkSession, base_dir: str) -> DataFrame:
    return _objects(spark, base_dir).select(
        *obj.IDENTITY, F.to_json(aspects.merged_aspects(F.col("fields"))).alias("aspects")
    )


def import_items(spark: SparkSession, base_dir: str) -> DataFrame:
    items = obj.with_items(_objects(spark, base_dir))
    return items.select(*obj.IDENTITY, F.to_json("entry").alias("entry"), "aspect_keys", "update_mask")


def schema_aspect(spark: SparkSession, base_dir: str) -> DataFrame:
    """The schema aspect of every table and view in a user schema."""
    ext = load_extracts(spark, base_dir)
    user_schemas = sch.scan_schemas(ext.schemata)
    rels = obj.relation_objects(ext, model.COMPAT, user_schemas)
    return rels.select(
        *rel.TRIPLE, "kind", F.to_json(aspects.schema_aspect(F.col("fields"))).alias("aspect")
    )


def _entries(spark: SparkSession, base_dir: str, kinds: tuple[str, ...]) -> DataFrame:
    items = obj.with_items(_objects(spark, base_dir, kinds))
    return items.select(*EXPORT_COLUMNS)


def root_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instance and database items from the source registry alone."""
    return _entries(spark, base_dir, ("instance", "database"))


def schema_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return _entries(spark, base_dir, ("schema",))


def table_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return _entries(spark, base_dir, ("table",))


def view_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return _entries(spark, base_dir, ("view",))


# --- scans and per-column operators ---------------------------------------------------


def scan_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    return sch.scan_schemas(read_table(spark, base_dir, "info_schemata"))


def distinct_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    return sch.distinct_schemas(read_table(spark, base_dir, "info_schemata"))


def filter_system_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    return sch.filter_system_schemas(read_table(spark, base_dir, "info_schemata"))


def _tables_columns(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "info_tables"), read_table(spark, base_dir, "info_columns")


def scan_table_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return rel.scan_table_columns(*_tables_columns(spark, base_dir))


def scan_view_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return rel.scan_view_columns(*_tables_columns(spark, base_dir))


def join_columns_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return rel.join_columns_tables(*_tables_columns(spark, base_dir))


def filter_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    return rel.filter_relations(read_table(spark, base_dir, "info_tables"))


def restrict_to_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    relations = rel.filter_relations(read_table(spark, base_dir, "info_tables"))
    user_schemas = sch.scan_schemas(read_table(spark, base_dir, "info_schemata"))
    return rel.restrict_to_schemas(relations, user_schemas)


def project_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return rel.project_fields(*_tables_columns(spark, base_dir))


def collect_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return rel.collect_fields(*_tables_columns(spark, base_dir))


def nullability_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each is_nullable value seen, its field mode and how many column rows carry it."""
    from metalog.functions.types import field_mode

    columns = read_table(spark, base_dir, "info_columns")
    return columns.groupBy("is_nullable").agg(F.count(F.lit(1)).alias("rows")).select(
        "is_nullable", field_mode(F.col("is_nullable")).alias("mode"), "rows"
    )


def classify_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each data_type seen with its class under both profiles and its row count."""
    from metalog.functions.types import metadata_type

    columns = read_table(spark, base_dir, "info_columns")
    return columns.groupBy("data_type").agg(F.count(F.lit(1)).alias("columns")).select(
        "data_type",
        metadata_type(F.col("data_type"), model.COMPAT).alias("metadata_type"),
        metadata_type(F.col("data_type"), model.CORRECTED).alias("metadata_type_corrected"),
        "columns",
    )


def escape_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each host and user-schema identifier is spelled in names and qualified names."""
    sources = read_table(spark, base_dir, "db_sources")
    schemata = read_table(spark, base_dir, "info_schemata")
    hosts = sources.select(F.lit("host").alias("part"), F.col("host").alias("value")).distinct()
    hosts = hosts.select(
        "part", "value",
        ids.host_in_name(F.col("value")).alias("in_name"),
        ids.host_in_fqn(F.col("value")).alias("in_fqn"),
    )
    schema_names = sch.scan_schemas(schemata).select(
        F.lit("schema").alias("part"), F.col("schema_name").alias("value")
    ).distinct()
    schema_names = schema_names.select(
        "part", "value",
        ids.schema_in_name(F.col("value")).alias("in_name"),
        ids.schema_in_fqn(F.col("value")).alias("in_fqn"),
    )
    both = hosts.unionByName(schema_names)
    spelled = both.groupBy("part", "in_name").agg(F.count(F.lit(1)).alias("_same"))
    return both.join(spelled, ["part", "in_name"]).select(
        "part", "value", "in_name", "in_fqn", (F.col("_same") > 1).alias("collides")
    )
