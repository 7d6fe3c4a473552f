"""File order, partition invariance and the shape of the export plan."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from metalog.operators import objects as obj
from metalog.operators import order
from metalog.plans import export
from metalog.sinks import jsonl, runs
from metalog.sources.extracts import Extracts, load_extracts


def check_blocks(rows):
    """Verify the file-order block rules over (position, kind, identity) rows."""
    rows = sorted(rows, key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    seen_instances, seen_databases, seen_schema_blocks = set(), set(), set()
    inst = db = None
    schema_block = None
    phase = None
    for r in rows:
        k = r["kind"]
        ikey = (r["target_project"], r["target_location"], r["entry_group"], r["host"])
        if k == "instance":
            assert ikey not in seen_instances
            seen_instances.add(ikey)
            inst, db, phase, schema_block = ikey, None, "instance", None
            continue
        assert ikey == inst, "row outside its instance block"
        if k == "database":
            assert r["source_id"] not in seen_databases
            seen_databases.add(r["source_id"])
            db, phase, schema_block = r["source_id"], "database", None
            continue
        assert r["source_id"] == db, "row outside its database block"
        if k == "schema":
            assert phase in ("database", "schema"), "schema after relations"
            phase = "schema"
            continue
        block = (db, r["schema_name"])
        if block != schema_block:
            assert block not in seen_schema_blocks, "schema's relations split"
            seen_schema_blocks.add(block)
            schema_block, phase = block, "table"
        if k == "view":
            phase = "view"
        else:
            assert phase == "table", "table after a view of the same schema"


def test_hierarchy_order_blocks(spark, data_root):
    rows = export.hierarchy_order(spark, str(data_root / "sf0.001")).collect()
    check_blocks([r.asDict() for r in rows])
    assert Counter(r.level for r in rows)[0] == sum(1 for r in rows if r.kind == "instance")


def test_ordered_single_file(spark, data_root):
    base = str(data_root / "odd")
    numbered = export.catalog_export_ordered_file(spark, base)
    root = spark.conf.get("spark.metalog.outputRoot") + "/catalog_export_ordered_file"
    path = runs.latest_run(spark, root)
    files = [f for f in spark.read.text(path).inputFiles()]
    assert len(files) == 1
    with open(files[0].replace("file:", ""), encoding="utf-8") as fh:
        lines = fh.read().split("\n")
    assert lines[-1] == ""
    by_position = {r.position: r.item for r in numbered.collect()}
    assert lines[:-1] == [by_position[p] for p in range(1, len(by_position) + 1)]


def test_ordered_parts_read_by_name_give_the_file_order(spark, data_root):
    base, root = str(data_root / "sf0.001"), f"{spark.conf.get('spark.metalog.outputRoot')}/ordered-parts-check"
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # or so few rows would be one file
    try:
        files = sorted(export.catalog_export_ordered_parts(spark, base, root).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(files) > 1
    path = runs.latest_run(spark, root)
    names = []
    for f in files:
        found = [json.loads(x.value)["entry"]["name"] for x in spark.read.text(f"{path}/{f.file}").collect()]
        assert (f["items"], f.first_name, f.last_name) == (len(found), found[0], found[-1])
        names += found
    one = export.catalog_export_ordered_file(spark, base).orderBy("position").collect()
    assert names == [r.name for r in one]


def test_jsonl_round_trip_loses_nothing(spark, data_root):
    base = str(data_root / "sf0.001")
    want = Counter(r.item for r in export.export_items(spark, base).collect())
    back = export.jsonl_sink(spark, base)
    got = Counter(json.dumps(json.loads(r.line)) for r in back.collect())
    assert got == Counter(json.dumps(json.loads(i)) for i in want.elements())
    again = export.jsonl_sink(spark, base)
    assert again.count() == sum(want.values())


def test_same_export_under_any_row_order_or_partitioning(spark, data_root):
    ext = load_extracts(spark, str(data_root / "odd"))
    shuffled = Extracts(
        sources=ext.sources.repartition(3).orderBy(F.rand(1)),
        schemata=ext.schemata.repartition(5).orderBy(F.rand(2)),
        tables=ext.tables.repartition(7).orderBy(F.rand(3)),
        columns=ext.columns.repartition(11).orderBy(F.rand(4)),
    )
    a = Counter(r.item for r in obj.export_rows(ext).select("item").collect())
    b = Counter(r.item for r in obj.export_rows(shuffled).select("item").collect())
    assert a == b


def test_export_plan_shape(spark, data_root):
    items = export.export_items(spark, str(data_root / "sf0.001"))
    plan = items._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scans = [line for line in plan.splitlines() if "info_columns" in line and "Scan" in line]
    assert len(scans) == 1
    assert "column_default" not in scans[0] and "landed_at" not in scans[0]


def test_position_numbering_is_gap_free_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=13).select((F.col("id") % 97).alias("k"), "id")
    numbered = order.number_consecutively(df, [F.col("k"), F.col("id")]).collect()
    pos = sorted(r.position for r in numbered)
    assert pos == list(range(1, 5001))
    ordered = sorted(numbered, key=lambda r: r.position)
    assert [(r.k, r.id) for r in ordered] == sorted((r.k, r.id) for r in numbered)


def test_item_heads_parse_back(spark, data_root):
    items = export.export_items(spark, str(data_root / "sf0.001"))
    heads = jsonl.item_heads(items.select(F.col("item").alias("line")))
    a = Counter((r.name, r.kind, r.parent_entry) for r in items.collect())
    b = Counter((r.name, r.kind, r.parent_entry) for r in heads.collect())
    assert a == b


def test_single_database_export_rejects_unknown_source(spark, data_root):
    import pytest

    root = f"{runs.job_root(spark, 'unknown-source-check')}/{runs.new_run_id()}"
    with pytest.raises(ValueError):
        export.single_database_export(spark, str(data_root / "sf0.001"), source_id=-42, output_root=root)
    assert runs.latest_run(spark, root) is None


def test_column_extract_is_shuffled_once_on_the_relation_key(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        items = export.export_items(spark, str(data_root / "sf0.001"))
        plan = items._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "info_columns" in line and "Scan" in line)
    depth = len(lines[scan]) - len(lines[scan].lstrip(" :|+-"))
    above = []
    for line in reversed(lines[:scan]):
        indent = len(line) - len(line.lstrip(" :|+-"))
        if indent < depth:
            above.append(line.strip(" :|+-"))
            depth = indent
    exchanges = [a for a in above if a.startswith("Exchange")]
    assert exchanges and "hashpartitioning(source_id" in exchanges[0]
    assert "table_schema" in exchanges[0] and "table_name" in exchanges[0]
    join_at = next(i for i, a in enumerate(above) if "SortMergeJoin [" in a)
    assert sum(1 for a in above[:join_at] if a.startswith("Exchange")) == 1
