"""Reports without a SQL statement, checked against brute force over the same data."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from metalog import model
from metalog.plans import export, reports, sync
from metalog.sources.extracts import read_table


def test_ancestor_paths_brute_force(spark, data_root):
    base = str(data_root / "odd")
    rows = export.export_items(spark, base).collect()
    parent = {}
    for r in rows:
        parent[r.name] = min(parent.get(r.name, r.parent_entry), r.parent_entry)
    want = Counter()
    for r in rows:
        path, at, dangling = [], r.parent_entry, False
        while at != "":
            if at not in parent:
                dangling = True
                break
            path.append(at)
            at = parent[at]
        want[(r.name, r.kind, tuple(path), len(path), dangling)] += 1
    got = Counter(
        (r.name, r.kind, tuple(r.ancestors), r.depth, r.dangling)
        for r in reports.ancestor_paths(spark, base).collect()
    )
    assert got == want
    assert all(not path for (_, kind, path, _, _) in want if kind == "view")


def _fields(item):
    aspects = json.loads(item)["entry"]["aspects"]
    return aspects.get(model.SCHEMA_ASPECT_KEY, {}).get("data", {}).get("fields")


def test_compat_corrected_diff_brute_force(spark, data_root):
    base = str(data_root / "odd")

    def unique(profile):
        rows = export.export_items(spark, base, profile).collect()
        n = Counter(r.name for r in rows)
        return {(r.name, r.kind): r for r in rows if n[r.name] == 1}

    old, new = unique("compat"), unique("corrected")
    want = set()
    for key in old.keys() | new.keys():
        if key not in new:
            want.add((*key, "removed", ()))
        elif key not in old:
            want.add((*key, "added", ()))
        else:
            what = []
            if _fields(old[key].item) != _fields(new[key].item):
                what.append("fields")
            if old[key].parent_entry != new[key].parent_entry:
                what.append("parent_entry")
            if what:
                want.add((*key, "changed", tuple(what)))
    got = {(r.name, r.kind, r.change, tuple(r.what)) for r in reports.compat_corrected_diff(spark, base).collect()}
    assert got == want


def test_field_changes_brute_force(spark, data_root):
    base = str(data_root / "sf0.01")
    exported = export.export_items(spark, base).where("kind in ('table', 'view')").collect()
    n_exp = Counter(r.name for r in exported)
    incoming = {r.name: _fields(r.item) for r in exported if n_exp[r.name] == 1}
    stored_rows = sync.snapshot_load(spark, base).collect()
    n_st = Counter(r.name for r in stored_rows)
    lines = {}
    for r in read_table(spark, base, "catalog_snapshot").collect():
        try:
            doc = json.loads(r.value)
        except ValueError:
            continue
        name = doc.get("entry", {}).get("name") if isinstance(doc, dict) else None
        if name in incoming and n_st[name] == 1:
            lines[name] = _fields(r.value)
    want = set()
    for name, stored in lines.items():
        new_by = defaultdict(list)
        old_by = defaultdict(list)
        for f in incoming[name] or []:
            new_by[f["name"]].append(f)
        for f in stored or []:
            old_by[f["name"]].append(f)
        for field in new_by.keys() | old_by.keys():
            a, b = new_by.get(field, []), old_by.get(field, [])
            o = b[0] if b else {}
            nw = a[0] if a else {}
            if len(a) > 1 or len(b) > 1:
                change = "ambiguous"
            elif not b:
                change = "added"
            elif not a:
                change = "removed"
            elif (o.get("mode"), o.get("dataType"), o.get("metadataType")) != (
                nw.get("mode"), nw.get("dataType"), nw.get("metadataType")
            ):
                change = "changed"
            else:
                continue
            if change == "ambiguous":
                want.add((name, field, change))
            else:
                want.add((name, field, change, o.get("mode"), nw.get("mode"), o.get("dataType"), nw.get("dataType")))
    got = set()
    for r in sync.field_changes(spark, base).collect():
        if r.change == "ambiguous":
            got.add((r.name, r.field, r.change))
        else:
            got.add((r.name, r.field, r.change, r.old_mode, r.new_mode, r.old_data_type, r.new_data_type))
    assert got == want


def test_delta_applied_to_stored_equals_import_sync(spark, data_root):
    base = str(data_root / "sf0.001")
    new_catalog = {r.name: r for r in sync.catalog_import_sync(spark, base).collect()}
    delta = {r.name: r for r in sync.delta_export(spark, base).collect()}
    labels = {r.name: r.action for r in sync.sync_entries_full(spark, base).collect()}
    stored_names = {r.name for r in sync.snapshot_load(spark, base).collect()}
    expected_names = (stored_names - {n for n, r in delta.items() if r.action == "DELETE"}) | {
        n for n, r in delta.items() if r.action == "CREATE"
    }
    expected_names -= {n for n, a in labels.items() if a == "CONFLICT" and n not in stored_names}
    assert set(new_catalog) == expected_names
    for name, r in delta.items():
        if r.action in ("CREATE", "UPDATE"):
            got = json.loads(new_catalog[name].item)["entry"]
            sent = json.loads(r.item)["entry"]
            for key in ("name", "fully_qualified_name", "parent_entry", "entry_type"):
                assert got.get(key) == sent.get(key)
            for key, aspect in sent["aspects"].items():
                assert got["aspects"][key] == aspect
