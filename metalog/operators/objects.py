"""The flat catalog-object table and the import items built from it.

One row per catalog object of every registered database::

    kind, target_project, target_location, entry_group, host,
    source_id, database, schema_name, table_name, fields

Instances come from the distinct (target, host) of the source registry,
databases from the registry itself, schemas from the user-schema scan, and
tables and views from the column extract grouped per relation. The five kinds
are concatenated without de-duplication, then a single projection derives
every identifier and item for all kinds at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metalog import model
from metalog.functions import aspects
from metalog.functions import identifiers as ids
from metalog.operators import relations as rel
from metalog.operators.joins import join_dimension, prefilter_by_dimension
from metalog.operators.schemas import scan_schemas
from metalog.sources.extracts import Extracts

TARGET = ["target_project", "target_location", "entry_group"]
IDENTITY = ["kind", *TARGET, "host", "source_id", "schema_name", "table_name"]
OBJECT_COLUMNS = [*IDENTITY[:6], "database", "schema_name", "table_name", "fields"]


def source_attributes(sources: DataFrame) -> DataFrame:
    """The registry columns an identifier needs, keyed by source_id."""
    return sources.select("source_id", "host", "database", *TARGET)


def registered_user_schemas(
    ext: Extracts, profile: model.Profile | str = model.COMPAT
) -> DataFrame:
    """scan_schemas restricted to sources present in the registry."""
    ids_only = ext.sources.select("source_id")
    return join_dimension(
        scan_schemas(ext.schemata, profile), ids_only, "source_id", "left_semi",
        small=ext.fits_broadcast("sources"),
    )


def relation_objects(
    ext: Extracts,
    profile: model.Profile | str = model.COMPAT,
    user_schemas: DataFrame | None = None,
) -> DataFrame:
    """Table and view objects in user schemas of registered sources, with ordered fields."""
    if user_schemas is None:
        user_schemas = registered_user_schemas(ext, profile)
    schema_keys = user_schemas.select("source_id", F.col("schema_name").alias("table_schema"))
    relations = rel.exported_relation_rows(ext.tables)
    schemas_small = ext.fits_broadcast("schemata")
    relations = join_dimension(
        relations, schema_keys, ["source_id", "table_schema"], "left_semi", small=schemas_small
    )
    relations = rel.distinct_by_triple(relations, "kind")
    columns = ext.columns.select(*rel.TRIPLE, *rel.COLUMN_PARTS)
    # Sheds column rows of system schemas and unknown sources before the shuffle;
    # the join to ``relations`` below enforces the same condition either way.
    columns = prefilter_by_dimension(
        columns, schema_keys, ["source_id", "table_schema"], small=schemas_small
    )
    joined = relations.join(rel.column_sets(columns), rel.TRIPLE, "inner")
    return joined.select(
        *rel.TRIPLE,
        "kind",
        rel.ordered_fields(F.col("columns"), profile).alias("fields"),
    )


def catalog_objects(
    ext: Extracts,
    profile: model.Profile | str = model.COMPAT,
    kinds: tuple[str, ...] = model.KINDS,
) -> DataFrame:
    """Objects of the requested ``kinds`` as one flat table (``OBJECT_COLUMNS``).

    Only the parts a caller asks for are planned: root entries never touch the
    column extract.
    """
    attrs = source_attributes(ext.sources)
    null_str = F.lit(None).cast("string")
    null_fields = F.lit(None).cast(model.FIELDS)
    parts = []
    if "instance" in kinds:
        parts.append(attrs.select(*TARGET, "host").distinct().select(
            F.lit("instance").alias("kind"), *TARGET, "host",
            F.lit(None).cast("bigint").alias("source_id"),
            null_str.alias("database"), null_str.alias("schema_name"), null_str.alias("table_name"),
            null_fields.alias("fields"),
        ))
    if "database" in kinds:
        parts.append(attrs.select(
            F.lit("database").alias("kind"), *TARGET, "host", "source_id", "database",
            null_str.alias("schema_name"), null_str.alias("table_name"), null_fields.alias("fields"),
        ))
    wants_relations = "table" in kinds or "view" in kinds
    if "schema" in kinds or wants_relations:
        user_schemas = registered_user_schemas(ext, profile)
    if "schema" in kinds:
        parts.append(join_dimension(
            user_schemas, attrs, "source_id", small=ext.fits_broadcast("sources")
        ).select(
            F.lit("schema").alias("kind"), *TARGET, "host", "source_id", "database",
            "schema_name", null_str.alias("table_name"), null_fields.alias("fields"),
        ))
    if wants_relations:
        relations = relation_objects(ext, profile, user_schemas)
        relations = relations.where(F.col("kind").isin(*kinds))
        relations = join_dimension(
            relations, attrs, "source_id", small=ext.fits_broadcast("sources")
        ).select(
            "kind", *TARGET, "host", "source_id", "database",
            F.col("table_schema").alias("schema_name"), "table_name", "fields",
        )
        parts.append(relations)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def union_entries(ext: Extracts, profile: model.Profile | str = model.COMPAT) -> DataFrame:
    return catalog_objects(ext, profile).select(*IDENTITY)


def with_identifiers(
    objects: DataFrame,
    profile: model.Profile | str = model.COMPAT,
    schema_key: str = model.SCHEMA_ASPECT_KEY,
) -> DataFrame:
    """Add name, fully_qualified_name, parent_entry, entry_type, marker_key and aspect_keys."""
    return objects.select(
        "*",
        ids.resource_name().alias("name"),
        ids.qualified_name().alias("fully_qualified_name"),
        ids.parent_entry(profile).alias("parent_entry"),
        ids.entry_type_path().alias("entry_type"),
        ids.marker_key().alias("marker_key"),
        ids.aspect_keys(schema_key).alias("aspect_keys"),
    )


def with_items(
    objects: DataFrame,
    profile: model.Profile | str = model.COMPAT,
    schema_key: str = model.SCHEMA_ASPECT_KEY,
) -> DataFrame:
    """Add the nested ``entry`` struct, ``aspect_keys``, ``update_mask`` and ``item`` JSON."""
    named = with_identifiers(objects, profile, schema_key)
    entry = F.struct(
        F.col("name"),
        F.col("fully_qualified_name"),
        F.col("parent_entry"),
        aspects.entry_source().alias("entry_source"),
        aspects.merged_aspects(F.col("fields"), schema_key).alias("aspects"),
        F.col("entry_type"),
    )
    with_entry = named.select("*", entry.alias("entry"), aspects.update_mask().alias("update_mask"))
    return with_entry.select(
        "*",
        F.to_json(F.struct("entry", "aspect_keys", "update_mask")).alias("item"),
    )


def export_rows(
    ext: Extracts,
    profile: model.Profile | str = model.COMPAT,
    schema_key: str = model.SCHEMA_ASPECT_KEY,
    kinds: tuple[str, ...] = model.KINDS,
) -> DataFrame:
    """Objects with their identifiers, nested entry and ``item`` JSON text."""
    return with_items(catalog_objects(ext, profile, kinds), profile, schema_key)
