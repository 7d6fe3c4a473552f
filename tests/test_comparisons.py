"""Drift between databases of one name, and copied relations; all databases are made up for the tests."""

from __future__ import annotations

from catalog_rows import extracts

from metalog.plans.comparisons import database_drift, relation_families


def test_drift_lists_holders_and_differing_fields(spark):
    target = ("demo", "loc1", "grp")
    ext = extracts(
        spark,
        sources=[(1, "test", "shop", *target), (2, "live", "shop", *target), (3, "old", "shop", *target), (4, "live", "Shop", *target)],
        schemata=[(1, "public"), (2, "public"), (4, "public")],
        tables=[(s, "public", "orders", "BASE TABLE") for s in (1, 2, 4)] + [(2, "public", "audit", "VIEW"), (1, "public", "same", "VIEW"), (2, "public", "same", "VIEW")],
        columns=[
            (1, "public", "orders", "id", 1, "bigint", "NO"),
            (2, "public", "orders", "id", 2, "bigint", "NO"),
            (2, "public", "orders", "id", 2, "bigint", "NO"),
            (1, "public", "orders", "note", 2, "text", "YES"),
            (2, "public", "orders", "note", 1, "text", "NO"),
            (2, "public", "orders", "Extra", 3, "text", "NO"),
            (4, "public", "orders", "id", 1, "bigint", "NO"),
            (2, "public", "audit", "id", 1, "bigint", "NO"),
            (1, "public", "same", "x", 1, None, "NO"),
            (2, "public", "same", "x", 1, None, "NO"),
        ],
    )
    found = {(r.database, r.table_name, r.kind): (r.copies, r.held_by, r.differing_fields) for r in database_drift(ext).collect()}
    assert found == {
        ("shop", "orders", "table"): (2, [1, 2], ["Extra", "note"]),
        ("shop", "audit", "view"): (2, [2], []),
        ("shop", "same", "view"): (2, [1, 2], []),
    }


def test_families_share_column_names(spark):
    ext = extracts(
        spark,
        sources=[(1, "a", "x", "demo", "loc1", "grp"), (2, "b", "y", "demo", "loc1", "grp")],
        schemata=[(1, "public"), (2, "public")],
        tables=[(1, "public", "t", "BASE TABLE"), (1, "public", "t_copy", "VIEW"), (2, "public", "t", "BASE TABLE"), (2, "public", "alone", "BASE TABLE")],
        columns=[
            (1, "public", "t", "id", 1, "bigint", "NO"),
            (1, "public", "t", "note", 2, "varchar", "NO"),
            (1, "public", "t_copy", "note", 1, "character varying", "YES"),
            (1, "public", "t_copy", "id", 2, "integer", "YES"),
            (2, "public", "t", "id", 1, "text", "NO"),
            (2, "public", "t", "note", 2, "text", "NO"),
            (2, "public", "alone", "ID", 1, "bigint", "NO"),
        ],
    )
    rows = relation_families(ext).collect()
    assert {(r.source_id, r.table_name): (r.n_columns, r.members, r.databases, r.type_twins) for r in rows} == {
        (1, "t"): (2, 3, 2, 2),
        (1, "t_copy"): (2, 3, 2, 2),
        (2, "t"): (2, 3, 2, 1),
    }
    assert {r.family for r in rows} == {min(r.name for r in rows)}
