"""Expressions that assemble entries, aspects and import items.

An import item is ``{entry: {name, fully_qualified_name, parent_entry,
entry_source, aspects, entry_type}, aspect_keys, update_mask}``. Every aspect
map has the single type ``model.ASPECTS`` for all kinds, so items of every kind
union into one column and serialise with one ``to_json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metalog import model
from metalog.functions import identifiers as ids


def entry_source() -> Column:
    """{display_name: raw schema or relation name, system}; NULL for instance and database."""
    display = F.when(F.col("kind") == "schema", F.col("schema_name")).when(
        ids.is_relation(), F.col("table_name")
    )
    return F.when(
        F.col("kind").isin("schema", "table", "view"),
        F.struct(display.alias("display_name"), F.lit(model.SYSTEM).alias("system")),
    )


def empty_aspect_data() -> Column:
    """An empty, non-NULL aspect payload of the common payload type."""
    return F.map_from_arrays(
        F.array().cast("array<string>"), F.array().cast(model.T.ArrayType(model.FIELDS))
    )


def marker_aspect(key: Column | None = None) -> Column:
    """{key: {aspect_type: key, data: {}}} for the kind's marker key."""
    key = ids.marker_key() if key is None else key
    return F.create_map(
        key, F.struct(key.alias("aspect_type"), empty_aspect_data().alias("data"))
    )


def schema_aspect(fields: Column, schema_key: str = model.SCHEMA_ASPECT_KEY) -> Column:
    """{K: {aspect_type: K, data: {fields: [...]}}} holding a relation's ordered fields."""
    key = F.lit(schema_key)
    return F.create_map(
        key,
        F.struct(
            key.alias("aspect_type"),
            F.create_map(F.lit("fields"), fields).alias("data"),
        ),
    )


def merged_aspects(fields: Column, schema_key: str = model.SCHEMA_ASPECT_KEY) -> Column:
    """Schema aspect then marker aspect for tables and views; the marker alone otherwise."""
    return F.when(
        ids.is_relation(), F.map_concat(schema_aspect(fields, schema_key), marker_aspect())
    ).otherwise(marker_aspect())


def update_mask() -> Column:
    """Always the array ['aspects'], for every kind."""
    return F.array(F.lit("aspects"))


def entry_struct(
    profile: model.Profile | str = model.COMPAT, schema_key: str = model.SCHEMA_ASPECT_KEY
) -> Column:
    return F.struct(
        ids.resource_name().alias("name"),
        ids.qualified_name().alias("fully_qualified_name"),
        ids.parent_entry(profile).alias("parent_entry"),
        entry_source().alias("entry_source"),
        merged_aspects(F.col("fields"), schema_key).alias("aspects"),
        ids.entry_type_path().alias("entry_type"),
    )


def item_struct(entry: Column, keys: Column) -> Column:
    return F.struct(entry.alias("entry"), keys.alias("aspect_keys"), update_mask().alias("update_mask"))
