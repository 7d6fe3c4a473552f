"""Added sync reports agree with the per-item results they summarise."""

from __future__ import annotations

from collections import Counter

from metalog import model
from metalog.plans import sync


def test_scope_coverage_matches_per_item_checks(spark, data_root):
    base = str(data_root / "sf0.001")
    got = {r.scope_id: r for r in sync.scope_coverage_report(spark, base).collect()}
    assert set(got) == {1, 2, 3}
    for scope_id, row in got.items():
        tests = Counter(r.failed_test for r in sync.check_import_scope(spark, base, scope_id).collect())
        assert row.admitted == tests[None]
        assert row.failed_entry_group == tests["entry_group"]
        assert row.failed_entry_type == tests["entry_type"]
        assert row.failed_aspect_types == tests["aspect_types"]


def test_schema_drift_sums_field_changes(spark, data_root):
    base = str(data_root / "sf0.01")
    changes = Counter(r.change for r in sync.field_changes(spark, base).collect())
    rows = sync.schema_drift_summary(spark, base).collect()
    for change in ("added", "removed", "changed", "ambiguous"):
        assert sum(r[change] for r in rows) == changes[change]
    assert sum(r.relations for r in rows) == len({r.name for r in sync.field_changes(spark, base).collect()})


def test_relations_on_one_side_count_for_their_database(spark):
    exported = spark.createDataFrame(
        [("h/databases/a/database_schemas/s/tables/kept", 1), ("h/databases/a/database_schemas/s/tables/new", 1)], "name string, source_id long"
    )
    stored = spark.createDataFrame(
        [(f"h/databases/{n}",) for n in (
            "a/database_schemas/s/tables/kept", "b/database_schemas/s/views/gone", "b/database_schemas/s/views/gone", "c/database_schemas/s/tables/old"
        )],
        "name string",
    )
    databases = spark.createDataFrame([("h/databases/a", 1), ("h/databases/b", 2)], "name string, source_id long")
    found = {tuple(r) for r in sync.relation_changes(exported, stored, databases).collect()}
    assert found == {(1, 1, 0), (2, 0, 1), (None, 0, 1)}


def test_schema_drift_lists_relations_of_one_side(spark, data_root):
    base = str(data_root / "sf0.001")
    rows = sync.schema_drift_summary(spark, base).collect()
    assert len({r.source_id for r in rows}) == len(rows)
    assert sum(r.relations_added for r in rows) > 0 and sum(r.relations_removed for r in rows) > 0


def test_changed_fields_are_found_without_gathering_fields(spark):
    f = lambda name, kind="text", mode="NULLABLE": (name, mode, kind, "STRING")
    rows = [
        ("same", 1, [f("a"), f("b")], [f("a"), f("b")]),
        ("moved", 1, [f("a"), f("b")], [f("b"), f("a")]),
        ("differs", 1, [f("a", "int"), f("new")], [f("a"), f("old"), None]),
        ("repeats", 1, [f("a"), f("a"), f("b")], [f("a"), f("a"), f("b")]),
        ("unknown", 1, [f("a")], None),
    ]
    fields = model.FIELDS.simpleString()
    found = sync.changed_fields(spark.createDataFrame(rows, f"name string, source_id bigint, fields {fields}, old {fields}"))
    assert {tuple(r)[:1] + tuple(r)[2:] for r in found.collect()} == {
        ("differs", "a", "changed", "NULLABLE", "NULLABLE", "text", "int"),
        ("differs", "new", "added", None, "NULLABLE", None, "text"),
        ("differs", "old", "removed", "NULLABLE", None, "text", None),
        ("repeats", "a", "ambiguous", None, None, None, None),
        ("unknown", "a", "added", None, "NULLABLE", None, "text"),
    }
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_only_lists_that_differ_are_brought_together(spark):
    f = lambda name, kind="text": (name, "NULLABLE", kind, "STRING")
    fields = model.FIELDS.simpleString()
    exported = [
        ("same", 1, [f("a")]), ("differs", 1, [f("a", "int")]), ("repeats", 1, [f("a"), f("a")]), ("none", 1, [f("a")]),
        ("new", 1, [f("a")]), ("twice", 1, [f("a")]), ("twice", 2, [f("b")]), ("copied", 1, [f("b")]),
    ]
    stored = [
        ("same", [f("a")]), ("differs", [f("a")]), ("repeats", [f("a"), f("a")]), ("none", None),
        ("old", [f("a")]), ("twice", [f("c")]), ("copied", [f("a")]), ("copied", [f("a")]),
    ]
    found = sync.unlike_relations(
        spark.createDataFrame(exported, f"name string, source_id bigint, fields {fields}"), spark.createDataFrame(stored, f"name string, old {fields}")
    )
    assert sorted(r.name for r in found.collect()) == ["differs", "none", "repeats"]
