"""Field lists, extract checks and reports on a stored catalog, against cases written by hand.

Every host, table and aspect here is made up for the test.
"""

from __future__ import annotations

import json

import pytest
from catalog_rows import extracts, shop

from metalog import model
from metalog.operators import relations
from metalog.plans import reports, sync

GROUP = "projects/demo/locations/loc1/entryGroups/grp"


def test_project_fields(spark):
    ext = shop(spark)
    rows = relations.project_fields(ext.tables, ext.columns).where("table_schema in ('public', 'c##ops')").collect()
    assert sorted((r.table_schema, r.table_name, r.kind, r.ordinal_position, tuple(r.field)) for r in rows) == [
        ("c##ops", "orders", "table", 1, ("label", "REQUIRED", "text", "STRING")),
        ("public", "open_orders", "view", 1, ("is_late", "NULLABLE", "boolean", "BOOLEAN")),
        ("public", "orders", "table", 1, ("id", "REQUIRED", "bigint", "NUMBER")),
        ("public", "orders", "table", 2, ("note", "NULLABLE", "character varying", "OTHER")),
        ("public", "orders", "table", 3, ("placed_on", "NULLABLE", "date", "DATETIME")),
    ]


def test_collect_fields_sorts_and_keeps_repeated_positions(spark):
    tables = [(1, "s", "t", "BASE TABLE"), (1, "s", "t", "BASE TABLE"), (2, "s", "t", "VIEW"), (1, "s", "bare", "BASE TABLE")]
    columns = [
        (1, "s", "t", "b", 2, "text", "YES"), (1, "s", "t", "é", 1, None, "yes"), (1, "s", "t", "Z", 1, "Integer", "NO"),
        (1, "s", "t", "b", 2, "text", "YES"), (1, "s", "t", "b", 2, None, "YES"), (2, "s", "t", "other", 1, "time", "YES"),
    ]
    ext = extracts(spark, [], [], tables, columns)
    found = {(r.source_id, r.table_name, r.kind): (r.n_fields, [tuple(f) for f in r.fields]) for r in relations.collect_fields(ext.tables, ext.columns).collect()}
    first = [("Z", "REQUIRED", "Integer", "NUMBER"), ("é", "REQUIRED", None, "OTHER"), ("b", "NULLABLE", None, "OTHER"), ("b", "NULLABLE", "text", "STRING")]
    assert found == {(1, "t", "table"): (4, first), (2, "t", "view"): (1, [("other", "NULLABLE", "time", "DATETIME")])}


@pytest.fixture(scope="module")
def faulty(spark):
    """One column row for each way to fail, some of which would fail a later check too."""
    sources = [(1, "db", "shop", "demo", "loc1", "grp")]
    tables = [(1, "s", "t", "BASE TABLE"), (9, "s", "t", "BASE TABLE")]
    columns = [
        (9, "s", "t", "a", 1, None, "YES"),
        (1, "s", "gone", "a", 1, None, "YES"), (1, "s", "gone", "a", 1, None, "YES"), (1, "s", "gone", "b", 2, "text", "NO"), (1, "S", "t", "a", 1, "text", "NO"),
        (1, "s", "t", "untyped", 1, None, "maybe"),
        (1, "s", "t", "flag", 2, "text", "yes"), (1, "s", "t", "no_flag", 3, "text", None),
        (1, "s", "t", "twin", 4, "text", "YES"), (1, "s", "t", "twin2", 4, "text", "YES"),
        (1, "s", "t", "good", 5, "text", "YES"), (1, "s", "t", "good", 5, "text", "YES"),
    ]
    return extracts(spark, sources, [(9, "s")], tables, columns)


def test_each_reason_to_reject_a_column_row(spark, faulty, tmp_path):
    found = reports.validate_extracts(spark, faulty, str(tmp_path))
    assert sorted((r.source_id, r.table_schema, r.table_name, r.column_name, r.reason) for r in found.collect()) == [
        (1, "S", "t", "a", "no_relation"),
        (1, "s", "gone", "a", "no_relation"), (1, "s", "gone", "a", "no_relation"), (1, "s", "gone", "b", "no_relation"),
        (1, "s", "t", "flag", "bad_nullable"), (1, "s", "t", "no_flag", "bad_nullable"),
        (1, "s", "t", "twin", "repeated_position"), (1, "s", "t", "twin2", "repeated_position"),
        (1, "s", "t", "untyped", "null_type"),
        (9, "s", "t", "a", "unknown_source"),
    ]
    (passed,) = tmp_path.glob("runs/*/passed")
    assert [r.column_name for r in spark.read.parquet(str(passed)).collect()] == ["good", "good"]


def test_orphans_by_source(spark, faulty):
    found = {r.source_id: tuple(r)[1:] for r in reports.orphan_extract_report(spark, faulty).collect()}
    assert found == {1: (True, 3, 2, 0), 9: (False, 0, 0, 3)}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> str:
    """A folder with a small stored catalog and one import scope."""
    base = tmp_path_factory.mktemp("stored")

    def item(name: str, parent: str | None, *aspects: str, group: str = GROUP) -> str:
        up = parent and f"{group}/entries/{parent}"
        return json.dumps({"entry": {"name": f"{group}/entries/{name}", "parent_entry": up, "aspects": {a: {"data": {}} for a in aspects}}})

    marker, steward, owner = "demo.loc1.postgresql-table", "demo.loc1.data-steward", "demo.loc1.owner.team"
    lines = [
        item("top", None), item("top/a", "top", marker, steward), item("top/a", "top", marker, steward), item("top/b", "TOP", steward, model.SCHEMA_ASPECT_KEY),
        item("top/c", "top ", owner), item("x", "top", "demo.loc1.other", group=GROUP + "2"), '{"entry": {"name": "cut', "",
    ]
    rows = [("f.jsonl", i + 1, line) for i, line in enumerate(lines)]
    scope = (1, "demo", "loc1", GROUP, [], ["projects/demo/locations/loc1/aspectTypes/data-steward"], "FULL", "INCREMENTAL")
    spark.createDataFrame(rows, model.TABLE_SCHEMAS["catalog_snapshot"]).write.parquet(f"{base}/catalog_snapshot.parquet")
    spark.createDataFrame([scope], model.TABLE_SCHEMAS["import_scopes"]).write.parquet(f"{base}/import_scopes.parquet")
    return str(base)


def test_entries_without_a_stored_parent(spark, stored):
    found = sorted(map(tuple, sync.hierarchy_integrity_check(spark, stored).collect()))
    at = f"{GROUP}/entries/"
    assert found == sorted([(at + "top/b", at + "TOP"), (at + "top/c", at + "top "), (f"{GROUP}2/entries/x", f"{GROUP}2/entries/top")])


def test_aspects_of_other_teams(spark, stored):
    found = sorted(map(tuple, sync.foreign_aspects_report(spark, stored).collect()))
    assert found == [("demo.loc1.data-steward", 2, True), ("demo.loc1.owner.team", 1, False)]
