"""What the writing jobs leave behind: per-group folders, delta files, quarantine plus pass-through."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from metalog.plans import export, reports, sync
from metalog.sinks import runs
from metalog.sources.extracts import read_table


def test_each_group_folder_holds_only_its_group(spark, data_root):
    base = str(data_root / "sf0.001")
    root = f"{runs.job_root(spark, 'groups-check')}/{runs.new_run_id()}"
    counts = {(r.target_project, r.target_location, r.entry_group): r.items
              for r in export.export_per_entry_group(spark, base, output_root=root).collect()}
    path = runs.latest_run(spark, root)
    back = spark.read.schema(
        "value string, target_project string, target_location string, entry_group string"
    ).text(path).collect()
    for r in back:
        group = f"projects/{r.target_project}/locations/{r.target_location}/entryGroups/{r.entry_group}/entries/"
        assert json.loads(r.value)["entry"]["name"].startswith(group)
    assert sum(counts.values()) == len(back) == export.export_items(spark, base).count()


def test_delta_run_holds_items_and_deletes(spark, data_root):
    base = str(data_root / "sf0.001")
    root = f"{runs.job_root(spark, 'delta-check')}/{runs.new_run_id()}"
    rows = sync.delta_export(spark, base, output_root=root).collect()
    path = runs.latest_run(spark, root)
    items = [json.loads(r.value) for r in spark.read.text(f"{path}/items").collect()]
    deletes = {r.value for r in spark.read.text(f"{path}/deletes").collect()}
    assert len(items) == sum(1 for r in rows if r.action in ("CREATE", "UPDATE"))
    assert deletes == {r.name for r in rows if r.action == "DELETE"}


def test_quarantine_and_pass_through_cover_every_row(spark, data_root):
    base = str(data_root / "odd")
    root = f"{runs.job_root(spark, 'validate-check')}/{runs.new_run_id()}"
    quarantined = reports.validate_extracts(spark, base, output_root=root).count()
    path = runs.latest_run(spark, root)
    passed = spark.read.parquet(f"{path}/passed")
    total = read_table(spark, base, "info_columns").count()
    assert quarantined + passed.count() == total
    assert passed.where(F.col("data_type").isNull()).count() == 0
