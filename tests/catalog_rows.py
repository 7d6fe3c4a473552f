"""Small hand-built extracts for tests; every name and host here is made up."""

from __future__ import annotations

import datetime as dt

from metalog import model
from metalog.sources.extracts import Extracts

CAPTURED = dt.datetime(2026, 12, 1, 2, 0, 0)
LANDED = dt.datetime(2026, 12, 1, 2, 5, 0)


def extracts(spark, sources, schemata, tables, columns) -> Extracts:
    """Build extracts from short tuples.

    sources: (source_id, host, database, project, location, group)
    schemata: (source_id, schema_name)
    tables: (source_id, schema, table, table_type)
    columns: (source_id, schema, table, column, position, data_type, is_nullable)
    """
    src = [(s[0], s[1], 5432, s[2], s[3], s[4], s[5], CAPTURED, None) for s in sources]
    sch = [(s[0], s[1], None, CAPTURED, LANDED) for s in schemata]
    tab = [(*t, CAPTURED, LANDED) for t in tables]
    col = [(c[0], c[1], c[2], c[3], c[4], c[5], c[6], None, None, None, CAPTURED, LANDED) for c in columns]
    return Extracts(
        sources=spark.createDataFrame(src, model.DB_SOURCES),
        schemata=spark.createDataFrame(sch, model.INFO_SCHEMATA),
        tables=spark.createDataFrame(tab, model.INFO_TABLES),
        columns=spark.createDataFrame(col, model.INFO_COLUMNS),
    )


def shop(spark) -> Extracts:
    """One database with the cases the naming, filter and field rules must handle."""
    sources = [(7, "db.example.com:5432", "shop", "demo", "loc1", "grp")]
    schemata = [(7, s) for s in ("public", "c##ops", "empty_schema", "pgagent", "pg_catalog", "information_schema")]
    tables = [
        (7, "public", "orders", "BASE TABLE"),
        (7, "public", "open_orders", "VIEW"),
        (7, "public", "no_columns", "BASE TABLE"),
        (7, "public", "remote", "FOREIGN"),
        (7, "c##ops", "orders", "BASE TABLE"),
        (7, "pgagent", "jobs", "BASE TABLE"),
        (7, "pg_catalog", "pg_class", "BASE TABLE"),
    ]
    columns = [
        (7, "public", "orders", "placed_on", 3, "date", "YES"),
        (7, "public", "orders", "id", 1, "bigint", "NO"),
        (7, "public", "orders", "note", 2, "character varying", "YES"),
        (7, "public", "open_orders", "is_late", 1, "boolean", "YES"),
        (7, "public", "remote", "id", 1, "integer", "YES"),
        (7, "c##ops", "orders", "label", 1, "text", None),
        (7, "pgagent", "jobs", "id", 1, "integer", "NO"),
        (7, "pg_catalog", "pg_class", "oid", 1, "oid", "NO"),
    ]
    return extracts(spark, sources, schemata, tables, columns)
