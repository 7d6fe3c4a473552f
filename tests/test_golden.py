"""The export of a small hand-built catalog, item by item, under both profiles."""

from __future__ import annotations

import json

from catalog_rows import extracts, shop
from metalog import model
from metalog.operators import objects as obj

I = "projects/demo/locations/loc1/entryGroups/grp/entries/db.example.com@5432"
D = I + "/databases/shop"
FQN = "postgresql:`db.example.com:5432`"


def marker(kind):
    key = f"demo.loc1.postgresql-{kind}"
    return {key: {"aspect_type": key, "data": {}}}


def schema_aspect(fields):
    key = model.SCHEMA_ASPECT_KEY
    return {key: {"aspect_type": key, "data": {"fields": fields}}}


def item(name, fqn, parent, kind, source=None, fields=None):
    entry = {"name": name, "fully_qualified_name": fqn, "parent_entry": parent}
    if source is not None:
        entry["entry_source"] = {"display_name": source, "system": "postgresql"}
    aspects = marker(kind)
    keys = [f"demo.loc1.postgresql-{kind}"]
    if fields is not None:
        aspects = {**schema_aspect(fields), **aspects}
        keys = [model.SCHEMA_ASPECT_KEY, *keys]
    entry["aspects"] = aspects
    entry["entry_type"] = f"projects/demo/locations/loc1/entryTypes/postgresql-{kind}"
    return {"entry": entry, "aspect_keys": keys, "update_mask": ["aspects"]}


def field(name, mode, data_type, meta):
    return {"name": name, "mode": mode, "dataType": data_type, "metadataType": meta}


def export(ext, profile="compat"):
    rows = obj.export_rows(ext, profile).select("name", "kind", "parent_entry", "item").collect()
    return rows, sorted((json.loads(r.item) for r in rows), key=lambda x: json.dumps(x, sort_keys=True))


def by_sorted(items):
    return sorted(items, key=lambda x: json.dumps(x, sort_keys=True))


def test_compat_items(spark):
    rows, items = export(shop(spark))
    expected = [
        item(I, FQN, "", "instance"),
        item(D, FQN + ".shop", I, "database"),
        item(D + "/database_schemas/c!!ops", FQN + ".shop.`c##ops`", I, "schema", "c##ops"),
        item(D + "/database_schemas/empty_schema", FQN + ".shop.empty_schema", I, "schema", "empty_schema"),
        item(D + "/database_schemas/public", FQN + ".shop.public", I, "schema", "public"),
        item(
            D + "/database_schemas/c!!ops/tables/orders", FQN + ".shop.`c##ops`.orders",
            D + "/database_schemas/c!!ops", "table", "orders",
            [field("label", "REQUIRED", "text", "STRING")],
        ),
        item(
            D + "/database_schemas/public/tables/orders", FQN + ".shop.public.orders",
            D + "/database_schemas/public", "table", "orders",
            [
                field("id", "REQUIRED", "bigint", "NUMBER"),
                field("note", "NULLABLE", "character varying", "OTHER"),
                field("placed_on", "NULLABLE", "date", "DATETIME"),
            ],
        ),
        item(
            D + "/database_schemas/public/views/open_orders", FQN + ".shop.public.open_orders",
            "", "view", "open_orders", [field("is_late", "NULLABLE", "boolean", "BOOLEAN")],
        ),
    ]
    assert items == by_sorted(expected)
    assert {r.kind for r in rows} == {"instance", "database", "schema", "table", "view"}


def test_corrected_items(spark):
    rows, items = export(shop(spark), "corrected")
    by_name = {i["entry"]["name"]: i for i in items}
    assert len(items) == 10
    assert D + "/database_schemas/pgagent" in by_name
    assert D + "/database_schemas/pgagent/tables/jobs" in by_name
    assert by_name[D + "/database_schemas/public"]["entry"]["parent_entry"] == D
    view = by_name[D + "/database_schemas/public/views/open_orders"]
    assert view["entry"]["parent_entry"] == D + "/database_schemas/public"
    orders = by_name[D + "/database_schemas/public/tables/orders"]
    note = orders["entry"]["aspects"][model.SCHEMA_ASPECT_KEY]["data"]["fields"][1]
    assert note == field("note", "NULLABLE", "character varying", "STRING")
    names = {r.name for r in rows}
    assert all(r.parent_entry == "" or r.parent_entry in names for r in rows)


def test_empty_schemata_gives_root_items_only(spark):
    ext = extracts(spark, [(1, "h", "d", "p", "l", "g")], [], [(1, "s", "t", "BASE TABLE")], [(1, "s", "t", "c", 1, "text", "YES")])
    rows, _ = export(ext)
    assert sorted(r.kind for r in rows) == ["database", "instance"]


def test_odd_names_and_types(spark):
    schemata = [(1, "o'brien"), (1, "a#b"), (1, "a!b"), (1, "Zürich"), (1, "pg"), (1, "PG_Upper")]
    tables = [
        (1, "o'brien", "x#y.z", "BASE TABLE"),
        (1, "a#b", "t", "BASE TABLE"),
        (1, "a!b", "t", "VIEW"),
        (1, "Zürich", 'quote"new\nline', "BASE TABLE"),
        (1, "pg", "t", "BASE TABLE"),
    ]
    columns = [
        (1, "o'brien", "x#y.z", "c", 1, None, "YES"),
        (1, "a#b", "t", "c", 1, " text", "yes"),
        (1, "a!b", "t", "c", 1, "VarChar", "YES"),
        (1, "Zürich", 'quote"new\nline', "ü", 1, "Integer", "NO"),
        (1, "pg", "t", "c", 1, "timestamp with time zone", "YES"),
    ]
    ext = extracts(spark, [(1, "10.0.0.1", "db", "p", "l", "g")], schemata, tables, columns)
    rows, items = export(ext)
    by_kind = {}
    for i in items:
        by_kind.setdefault(i["entry"]["entry_type"].rsplit("-", 1)[1], []).append(i)
    schema_names = sorted(i["entry"]["entry_source"]["display_name"] for i in by_kind["schema"])
    assert schema_names == sorted(["o'brien", "a#b", "a!b", "Zürich", "pg", "PG_Upper"])
    names = [r.name for r in rows if r.kind == "schema"]
    assert names.count("projects/p/locations/l/entryGroups/g/entries/10.0.0.1/databases/db/database_schemas/a!b") == 2
    fields = {
        i["entry"]["entry_source"]["display_name"]: i["entry"]["aspects"][model.SCHEMA_ASPECT_KEY]["data"]["fields"][0]
        for i in by_kind["table"] + by_kind["view"]
    }
    assert fields["x#y.z"]["metadataType"] == "OTHER" and fields["x#y.z"].get("dataType") is None
    assert fields["t"]["metadataType"] in {"OTHER", "STRING"}
    assert fields['quote"new\nline'] == field("ü", "REQUIRED", "Integer", "NUMBER")
    assert all("\n" not in r.item for r in rows)
    fqns = {i["entry"]["fully_qualified_name"] for i in by_kind["table"]}
    assert "postgresql:`10.0.0.1`.db.o'brien.x#y.z" in fqns


def test_two_databases_on_one_host_share_one_instance(spark):
    sources = [(1, "h:5432", "a", "p", "l", "g"), (2, "h:5432", "b", "p", "l", "g"), (3, "h:5432", "c", "p", "l2", "g")]
    ext = extracts(spark, sources, [], [], [])
    rows, _ = export(ext)
    assert sorted(r.kind for r in rows) == ["database", "database", "database", "instance", "instance"]
