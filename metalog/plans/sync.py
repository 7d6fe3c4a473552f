"""Sync jobs: apply an export to the stored catalog as the import would, and report on it.

Parameters that select an import request (``scope_id``) read that one row of
``import_scopes``; the scope is unique per id, so it is the one small value
brought to the driver, as literals for the scope tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metalog import model
from metalog.functions import identifiers as ids
from metalog.operators import objects as obj
from metalog.operators import sync
from metalog.operators.joins import fits_broadcast
from metalog.sinks import runs
from metalog.sources import snapshot as snap
from metalog.sources.extracts import load_extracts, read_table


def load_scope(spark: SparkSession, base_dir: str, scope_id: int) -> model.Scope:
    rows = (
        read_table(spark, base_dir, "import_scopes")
        .where(F.col("scope_id") == F.lit(scope_id))
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"scope_id {scope_id} must name exactly one import_scopes row")
    row = rows[0]
    return model.Scope(
        scope_id=row.scope_id,
        group_path=row.entry_group,
        entry_types=tuple(row.entry_types or ()),
        aspect_types=tuple(row.aspect_types or ()),
    )


def _export(spark: SparkSession, base_dir: str, profile: model.Profile | str = model.COMPAT) -> DataFrame:
    return obj.export_rows(load_extracts(spark, base_dir), profile)


def _stored(spark: SparkSession, base_dir: str) -> snap.LoadedSnapshot:
    return snap.load_snapshot(read_table(spark, base_dir, "catalog_snapshot"))


def _synced(spark: SparkSession, base_dir: str, scope_id: int) -> DataFrame:
    scope = load_scope(spark, base_dir, scope_id)
    incoming = sync.check_scope(_export(spark, base_dir), scope).where("in_scope")
    stored = snap.named_lines(read_table(spark, base_dir, "catalog_snapshot"))
    return sync.sync_entries(incoming.select("name", "entry", "aspect_keys"), stored, scope)


def check_import_scope(spark: SparkSession, base_dir: str, scope_id: int = 1) -> DataFrame:
    """Each exported item marked in or out of the scope, with the first failing test."""
    scope = load_scope(spark, base_dir, scope_id)
    return sync.check_scope(_export(spark, base_dir), scope).select(
        "name", "kind", "in_scope", "failed_test"
    )


def sync_entries_full(spark: SparkSession, base_dir: str, scope_id: int = 1) -> DataFrame:
    """The FULL-sync action of every name in the export or the stored catalog."""
    return _synced(spark, base_dir, scope_id).select("name", "entry_type", "action")


def sync_aspects_incremental(spark: SparkSession, base_dir: str, scope_id: int = 1) -> DataFrame:
    """Merged aspects of every created, updated or unchanged entry."""
    merged = sync.with_merge(_synced(spark, base_dir, scope_id))
    return merged.select("name", F.col("merged_text").alias("aspects"), F.col("merged_keys").alias("aspect_keys"))


def sync_action_summary(spark: SparkSession, base_dir: str, scope_id: int = 1) -> DataFrame:
    """How many names get each action, per entry type."""
    synced = _synced(spark, base_dir, scope_id)
    return synced.groupBy("action", "entry_type").agg(F.count(F.lit(1)).alias("n"))


def delta_export(
    spark: SparkSession, base_dir: str, scope_id: int = 1, output_root: str | None = None
) -> DataFrame:
    """Only what changed: items to create or update, written as JSON Lines, and names to delete.

    The run folder holds ``items/`` (JSON Lines) and ``deletes/`` (one name per line).
    """
    root = output_root or runs.job_root(spark, f"delta_export/scope_id={scope_id}")
    changes = sync.delta(_synced(spark, base_dir, scope_id))
    run_id = runs.new_run_id()
    path = runs.run_path(root, run_id)
    # Stored once: the items, the deletes and the returned rows are one consistent result.
    changes = runs.materialize(changes, "delta")
    changes.where(F.col("item").isNotNull()).select(F.col("item").alias("value")).write.mode(
        "errorifexists"
    ).text(f"{path}/items")
    changes.where(F.col("action") == "DELETE").select(F.col("name").alias("value")).write.mode(
        "errorifexists"
    ).text(f"{path}/deletes")
    runs.publish(spark, root, run_id)
    return changes


def catalog_import_sync(
    spark: SparkSession, base_dir: str, scope_id: int = 1, output_root: str | None = None
) -> DataFrame:
    """The stored catalog after the import, written as a new table version and returned."""
    root = output_root or runs.job_root(spark, f"catalog_import_sync/scope_id={scope_id}")
    catalog = sync.new_catalog(_synced(spark, base_dir, scope_id))
    path = runs.write_run(catalog, root, "parquet")
    return spark.read.parquet(path)


def snapshot_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored items, parsed and normalised; unreadable lines are left out."""
    return _stored(spark, base_dir).items.select(*snap.LOADED_COLUMNS)


def snapshot_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored lines that cannot be read as items, with the reason."""
    return _stored(spark, base_dir).quarantine


def snapshot_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored entries per entry group and type, plus one row counting unreadable lines."""
    loaded = _stored(spark, base_dir)
    name = F.col("name")
    at = F.locate("/entries/", name)
    group = F.when(at > 0, F.expr("substring(name, 1, locate('/entries/', name) - 1)")).otherwise(name)
    counts = loaded.items.groupBy(group.alias("entry_group"), "entry_type").agg(
        F.countDistinct("name").alias("entries")
    )
    bad = loaded.quarantine.agg(F.count(F.lit(1)).alias("entries")).select(
        F.lit(None).cast("string").alias("entry_group"),
        F.lit(None).cast("string").alias("entry_type"),
        "entries",
    )
    return counts.unionByName(bad)


def hierarchy_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored entries whose parent entry is not itself a stored entry."""
    items = _stored(spark, base_dir).items
    children = items.where((F.col("parent_entry").isNotNull()) & (F.col("parent_entry") != "")).select(
        "name", "parent_entry"
    ).distinct()
    names = items.select(F.col("name").alias("parent_entry")).distinct()
    return children.join(names, "parent_entry", "left_anti").select("name", "parent_entry")


def foreign_aspects_report(spark: SparkSession, base_dir: str, scope_id: int = 1) -> DataFrame:
    """Stored aspects the export never produces, which an INCREMENTAL sync must keep."""
    scope = load_scope(spark, base_dir, scope_id)
    items = _stored(spark, base_dir).items.where(
        F.col("name").startswith(scope.group_path + "/entries/")
    )
    keys = items.select("name", F.explode("aspect_types").alias("aspect_key")).distinct()
    foreign = keys.where(ids.is_foreign_aspect(F.col("aspect_key")))
    allowed = F.array(*[F.lit(a) for a in scope.aspect_types]).cast("array<string>")
    return foreign.groupBy("aspect_key").agg(F.countDistinct("name").alias("entries")).select(
        "aspect_key",
        "entries",
        F.coalesce(F.array_contains(allowed, ids.aspect_type_path(F.col("aspect_key"))), F.lit(False)).alias(
            "in_scope"
        ),
    )


def field_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns added, removed or changed for relations in both the export and the stored catalog.

    A relation takes part when its name occurs once in the export and once
    among the stored entries; fields are matched by exact name.
    """
    return _field_changes(spark, base_dir).drop("source_id")


def _field_lists(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Field lists of the exported relations and of all stored entries, stored once for the steps that read them."""
    exported = obj.export_rows(load_extracts(spark, base_dir), model.COMPAT, kinds=("table", "view"))
    listed = F.try_variant_get(
        F.try_parse_json("value"),
        f"$.entry.aspects['{model.SCHEMA_ASPECT_KEY}'].data.fields",
        model.FIELDS.simpleString(),
    )
    return (
        runs.materialize(exported.select("name", "source_id", "fields"), "exported-fields"),
        runs.materialize(_stored(spark, base_dir).items.select("name", "entry_type", listed.alias("old")), "stored-fields"),
    )


def _field_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """``field_changes`` rows with the source_id of each relation."""
    return changed_fields(unlike_relations(*_field_lists(spark, base_dir)))


def unlike_relations(exported: DataFrame, stored: DataFrame) -> DataFrame:
    """Relations that stand once on each side and whose lists ``fields`` and ``old`` differ or repeat a name.

    Most relations do not change, so digests are compared first: only the lists of the others are brought together.
    """
    digest = lambda fields: F.sha2(F.to_json(fields), 256)
    once = lambda rows, *values: rows.groupBy("name").agg(F.count(F.lit(1)).alias("_n"), *values).where("_n = 1").drop("_n")
    new = once(exported, F.first(digest("fields")).alias("new"), F.first(repeats_name("fields")).alias("repeats"))
    pairs = new.join(once(stored, F.first(digest("old")).alias("was")), "name")
    names = runs.materialize(pairs.where(~F.col("new").eqNullSafe(F.col("was")) | F.col("repeats")).select("name"), "unlike-relations")
    # The names are the side that is held in memory, however many they are; the lists pass by unsorted.
    names = F.broadcast(names) if fits_broadcast(names) else names.hint("shuffle_hash")
    return exported.join(names, "name", "left_semi").join(stored.join(names, "name", "left_semi").select("name", "old"), "name")


def repeats_name(fields: str) -> Column:
    return F.size(F.array_distinct(F.transform(fields, lambda f: f["name"]))) < F.size(fields)


def changed_fields(relations: DataFrame) -> DataFrame:
    """The fields in which each row's list ``fields`` differs from ``old``, and those that either list repeats.

    A relation has few fields, so its lists are compared where they are: only changes become rows.
    """
    named = lambda fields, name: F.filter(fields, lambda f: f["name"].eqNullSafe(name))
    listed = lambda c: F.filter(F.coalesce(c, F.array().cast(model.FIELDS)), lambda f: f.isNotNull())
    unlike = relations.where(~F.col("fields").eqNullSafe(F.col("old")) | repeats_name("fields"))
    rows = unlike.select("name", "source_id", listed(F.col("fields")).alias("new"), listed(F.col("old")).alias("old"))
    names = F.array_distinct(F.transform(F.concat("new", "old"), lambda f: f["name"]))
    found = F.transform(names, lambda n: F.struct(n.alias("field"), named(F.col("new"), n).alias("new"), named(F.col("old"), n).alias("old")))
    each = rows.select("name", "source_id", F.explode(found).alias("f")).select("name", "source_id", "f.*")
    new, old = F.get("new", F.lit(0)), F.get("old", F.lit(0))
    differs = ~(new["mode"].eqNullSafe(old["mode"]) & new["dataType"].eqNullSafe(old["dataType"]) & new["metadataType"].eqNullSafe(old["metadataType"]))
    change = (
        F.when((F.size("new") > 1) | (F.size("old") > 1), F.lit("ambiguous"))
        .when(F.size("old") == 0, F.lit("added"))
        .when(F.size("new") == 0, F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    sure = lambda value: F.when(F.col("change") != "ambiguous", value)
    return each.select("*", change.alias("change")).where(F.col("change").isNotNull()).select(
        "name", "source_id", "field", "change",
        sure(old["mode"]).alias("old_mode"), sure(new["mode"]).alias("new_mode"),
        sure(old["dataType"]).alias("old_data_type"), sure(new["dataType"]).alias("new_data_type"),
    )


def scope_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per import scope: how many exported items it admits, and how many fail each test.

    Items are first counted per (group path, entry type, aspect keys), a table
    with a handful of rows per entry group, materialised once. Those counts join
    the scopes on the group path (an equi-join); items of other groups fail a
    scope's first test.
    """
    from metalog.operators.joins import join_dimension

    items = _export(spark, base_dir).select("name", "entry_type", "aspect_keys")
    group = F.expr("substring(name, 1, locate('/entries/', name) - 1)")
    shapes = items.groupBy(group.alias("group_path"), "entry_type", "aspect_keys").agg(
        F.count(F.lit(1)).alias("n")
    )
    shapes = runs.materialize(shapes, "scope-shapes")
    total = shapes.agg(F.sum("n")).first()[0] or 0
    scopes = read_table(spark, base_dir, "import_scopes").select(
        "scope_id", F.col("entry_group").alias("group_path"), "entry_types", "aspect_types"
    )
    matched = join_dimension(shapes, scopes, "group_path", "inner")
    allowed = F.col("aspect_types")
    aspects_ok = F.forall(
        F.col("aspect_keys"),
        lambda k: F.coalesce(F.array_contains(allowed, ids.aspect_type_path(k)), F.lit(False)),
    )
    type_ok = F.coalesce(F.array_contains("entry_types", F.col("entry_type")), F.lit(False))
    failed = F.when(~type_ok, "entry_type").when(~aspects_ok, "aspect_types")
    n = F.col("n")
    per_scope = matched.groupBy("scope_id").agg(
        F.sum(n).alias("_in_group"),
        F.sum(F.when(failed.isNull(), n).otherwise(0)).alias("admitted"),
        F.sum(F.when(failed == "entry_type", n).otherwise(0)).alias("failed_entry_type"),
        F.sum(F.when(failed == "aspect_types", n).otherwise(0)).alias("failed_aspect_types"),
    )
    zero = F.lit(0).cast("bigint")
    out = scopes.select("scope_id").join(per_scope, "scope_id", "left")
    return out.select(
        "scope_id",
        F.coalesce("admitted", zero).cast("bigint").alias("admitted"),
        (F.lit(total) - F.coalesce("_in_group", zero)).cast("bigint").alias("failed_entry_group"),
        F.coalesce("failed_entry_type", zero).cast("bigint").alias("failed_entry_type"),
        F.coalesce("failed_aspect_types", zero).cast("bigint").alias("failed_aspect_types"),
    )


def relation_changes(exported: DataFrame, stored: DataFrame, databases: DataFrame) -> DataFrame:
    """Per ``source_id``: how many relations only the export holds and how many only the stored catalog holds.

    ``exported`` and ``databases`` have ``name`` and ``source_id``, ``stored`` has ``name``. A stored
    relation belongs to the database that its name starts with; without one its source is NULL.
    """
    new = exported.groupBy("name").agg(F.min("source_id").alias("source_id"), F.lit(True).alias("exported"))
    old = stored.select("name").distinct().withColumn("stored", F.lit(True))
    one_sided = new.join(old, "name", "full_outer").where("exported IS NULL OR stored IS NULL")
    counts = one_sided.groupBy("source_id", F.substring_index("name", "/database_schemas/", 1).alias("database")).agg(
        F.count("exported").alias("relations_added"), F.count("stored").alias("relations_removed")
    )
    owners = databases.groupBy(F.col("name").alias("database")).agg(F.min("source_id").alias("owner"))
    return counts.join(owners, "database", "left").groupBy(F.coalesce("source_id", "owner").alias("source_id")).agg(
        F.sum("relations_added").alias("relations_added"), F.sum("relations_removed").alias("relations_removed")
    )


def schema_drift_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per database: relations added and removed against the stored catalog, and column changes in the others.

    ``relations`` counts those on both sides whose columns changed. Stored relations of
    databases that are no longer exported stand under a NULL ``source_id``.
    """
    change = F.col("change")
    exported, entries = _field_lists(spark, base_dir)
    columns = changed_fields(unlike_relations(exported, entries)).groupBy("source_id").agg(
        F.countDistinct("name").alias("relations"),
        *(F.count(F.when(change == c, 1)).alias(c) for c in ("added", "removed", "changed", "ambiguous")),
    )
    databases = obj.export_rows(load_extracts(spark, base_dir), model.COMPAT, kinds=("database",))
    kinds = [f"/{model.SYSTEM}-{k}" for k in ("table", "view")]
    stored = entries.where(F.col("entry_type").endswith(kinds[0]) | F.col("entry_type").endswith(kinds[1]))
    relations = relation_changes(exported, stored, databases.select("name", "source_id"))
    both = columns.alias("c").join(relations.alias("r"), F.col("c.source_id").eqNullSafe(F.col("r.source_id")), "full_outer")
    counts = ("relations", "added", "removed", "changed", "ambiguous", "relations_added", "relations_removed")
    return both.select(F.coalesce("c.source_id", "r.source_id").alias("source_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in counts))
