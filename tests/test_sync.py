"""Scope check, FULL entry sync and INCREMENTAL aspect merge on a small made-up catalog."""

from __future__ import annotations

import json

from catalog_rows import shop

from metalog import model
from metalog.operators import objects as obj
from metalog.sources.snapshot import load_snapshot

G = "projects/demo/locations/loc1/entryGroups/grp"
D = G + "/entries/db.example.com@5432/databases/shop"
KINDS = model.KINDS
SCOPE = model.Scope(
    1, G,
    tuple(f"projects/demo/locations/loc1/entryTypes/postgresql-{k}" for k in KINDS),
    tuple(f"projects/demo/locations/loc1/aspectTypes/postgresql-{k}" for k in KINDS)
    + ("projects/catalog-types/locations/global/aspectTypes/schema",),
)
STEWARD = "demo.loc1.steward"


def incoming_items(spark):
    return obj.export_rows(shop(spark))


def stored_lines(spark, items):
    """A stored catalog derived from the export, with one change of every kind."""
    lines = []
    for it in items:
        doc = json.loads(it)
        name = doc["entry"]["name"]
        if name == D + "/database_schemas/public/views/open_orders":
            continue  # missing from the stored side: CREATE
        if name == D + "/database_schemas/public/tables/orders":
            fields = doc["entry"]["aspects"][model.SCHEMA_ASPECT_KEY]["data"]["fields"]
            fields[0]["mode"] = "NULLABLE"  # UPDATE
        if name == D + "/database_schemas/c!!ops/tables/orders":
            doc["entry"]["aspects"][STEWARD] = {"aspect_type": STEWARD, "data": {"owner": "team-1"}}
        if doc["entry"]["entry_type"].endswith("instance"):
            doc["update_mask"] = "aspects"  # the older shape
        lines.append(json.dumps(doc))
    gone = json.loads(lines[-1])
    gone["entry"]["name"] = D + "/database_schemas/public/tables/dropped"
    gone["entry"]["aspects"].pop(STEWARD, None)
    lines.append(json.dumps(gone))  # stored only, in scope: DELETE
    other = json.loads(lines[0])
    other["entry"]["name"] = "projects/demo/locations/loc1/entryGroups/other/entries/h"
    lines.append(json.dumps(other))  # stored only, other group: RETAIN
    lines.append(lines[2])  # an exact copy at another position counts once
    lines.append(lines[3][:40])  # truncated
    lines.append("")
    rows = [("/import/part-0.jsonl", i + 1, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, model.CATALOG_SNAPSHOT)


def test_snapshot_quarantine_and_shapes(spark):
    items = [r.item for r in incoming_items(spark).collect()]
    stored = load_snapshot(stored_lines(spark, items))
    reasons = sorted(r.reason for r in stored.quarantine.collect())
    assert reasons == ["empty_line", "unparsable_json"]
    rows = stored.items.collect()
    assert len(rows) == len({r.name for r in rows})
    assert all(r.update_mask == ["aspects"] for r in rows)
    steward = [r for r in rows if STEWARD in r.aspect_types]
    assert len(steward) == 1 and steward[0].aspect_types == sorted(steward[0].aspect_types)
