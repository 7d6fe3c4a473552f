"""Shared vocabulary: object kinds, profiles, type-class lists, declared schemas.

Everything a job needs to agree on lives here, so that the export, the sync and
the reports all speak of the same kinds, keys and shapes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The catalog system every entry names as its source.
SYSTEM = "postgresql"

# Key (and aspect type) of the schema aspect that carries a relation's fields.
SCHEMA_ASPECT_KEY = "catalog-types.global.schema"

# Object kinds, top of the hierarchy first, and their depth in it.
KINDS = ("instance", "database", "schema", "table", "view")
LEVELS = {"instance": 0, "database": 1, "schema": 2, "table": 3, "view": 3}

# information_schema.tables.table_type values that become catalog objects.
TABLE_TYPE_KIND = {"BASE TABLE": "table", "VIEW": "view"}

# Upper-cased type names per metadata class, as the exported format defines them.
NUMBER_TYPES = ("INTEGER", "BIGINT", "SMALLINT", "NUMERIC", "DECIMAL", "REAL", "DOUBLE PRECISION")
STRING_TYPES = ("TEXT", "VARCHAR", "CHAR", "BPCHAR")
DATETIME_TYPES = ("TIMESTAMP", "TIMESTAMPTZ", "DATE", "TIME", "TIMETZ")
BOOLEAN_TYPES = ("BOOLEAN",)

# Long spellings that information_schema.columns.data_type actually reports;
# only the corrected profile recognises them.
LONG_STRING_TYPES = ("CHARACTER VARYING", "CHARACTER")
LONG_DATETIME_TYPES = (
    "TIMESTAMP WITH TIME ZONE",
    "TIMESTAMP WITHOUT TIME ZONE",
    "TIME WITH TIME ZONE",
    "TIME WITHOUT TIME ZONE",
)


@dataclass(frozen=True)
class Profile:
    """How identifiers, parents and type classes are derived.

    ``compat`` reproduces the established export format exactly, including four
    behaviours that look like bugs; ``corrected`` fixes them.
    """

    name: str
    # "like": drop names LIKE 'pg_%' ('_' is a wildcard); "prefix": drop names starting 'pg_'.
    schema_filter: str
    # Parent of a schema entry: "instance" or "database".
    schema_parent: str
    # Parent of a view entry: "none" (empty string) or "schema".
    view_parent: str
    # Whether the long information_schema type spellings are classified.
    long_type_names: bool


COMPAT = Profile("compat", "like", "instance", "none", False)
CORRECTED = Profile("corrected", "prefix", "database", "schema", True)


def as_profile(profile: Profile | str) -> Profile:
    if isinstance(profile, Profile):
        return profile
    if profile == "compat":
        return COMPAT
    if profile == "corrected":
        return CORRECTED
    raise ValueError(f"unknown profile {profile!r}; use 'compat' or 'corrected'")


@dataclass(frozen=True)
class Target:
    """Where a database's entries belong; ``group_path`` is the entry group's full path."""

    project: str
    location: str
    group_path: str


@dataclass(frozen=True)
class Scope:
    """One import request's scope: the group path and the allowed type paths."""

    scope_id: int
    group_path: str
    entry_types: tuple[str, ...]
    aspect_types: tuple[str, ...]


# --- declared schemas of the landed extracts -------------------------------------------

DB_SOURCES = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("database", T.StringType()),
        T.StructField("target_project", T.StringType()),
        T.StructField("target_location", T.StringType()),
        T.StructField("entry_group", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("engine_version", T.StringType()),
    ]
)

INFO_SCHEMATA = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("schema_owner", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

INFO_TABLES = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("table_type", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

INFO_COLUMNS = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal_position", T.IntegerType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("is_nullable", T.StringType()),
        T.StructField("column_default", T.StringType()),
        T.StructField("character_maximum_length", T.IntegerType()),
        T.StructField("udt_name", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

CATALOG_SNAPSHOT = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

IMPORT_SCOPES = T.StructType(
    [
        T.StructField("scope_id", T.LongType()),
        T.StructField("target_project", T.StringType()),
        T.StructField("target_location", T.StringType()),
        T.StructField("entry_group", T.StringType()),
        T.StructField("entry_types", T.ArrayType(T.StringType())),
        T.StructField("aspect_types", T.ArrayType(T.StringType())),
        T.StructField("entry_sync_mode", T.StringType()),
        T.StructField("aspect_sync_mode", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "db_sources": DB_SOURCES,
    "info_schemata": INFO_SCHEMATA,
    "info_tables": INFO_TABLES,
    "info_columns": INFO_COLUMNS,
    "catalog_snapshot": CATALOG_SNAPSHOT,
    "import_scopes": IMPORT_SCOPES,
}

# --- the import item --------------------------------------------------------------------

FIELD = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("dataType", T.StringType()),
        T.StructField("metadataType", T.StringType()),
    ]
)
FIELDS = T.ArrayType(FIELD)
ASPECT_DATA = T.MapType(T.StringType(), FIELDS)
ASPECT = T.StructType(
    [
        T.StructField("aspect_type", T.StringType()),
        T.StructField("data", ASPECT_DATA),
    ]
)
ASPECTS = T.MapType(T.StringType(), ASPECT)
ENTRY_SOURCE = T.StructType(
    [
        T.StructField("display_name", T.StringType()),
        T.StructField("system", T.StringType()),
    ]
)
