"""Nothing landed or stored is lost: out-of-order batches, glued lines, unknown members."""

from __future__ import annotations

import datetime as dt
import json

from metalog import model
from metalog.operators.curate import CURATED_KEYS, merge_landed
from metalog.plans import reports
from metalog.sources import snapshot

T0 = dt.datetime(2026, 12, 1, 1, 0)
GROUP = "projects/p/locations/l/entryGroups/g"
SCOPE = model.Scope(1, GROUP, ("projects/p/locations/l/entryTypes/t",), ("projects/p/locations/l/aspectTypes/a",))


def test_batches_may_be_merged_in_any_order(spark):
    keys = CURATED_KEYS["info_schemata"]
    # Made-up rows that differ only in their landing time.
    landed = lambda *hours: spark.createDataFrame([(1, "public", None, T0, T0 + dt.timedelta(hours=h)) for h in hours], model.INFO_SCHEMATA)
    late_first = merge_landed(merge_landed(None, landed(10), keys), landed(9), keys)
    again = merge_landed(late_first, landed(9, 10), keys)
    for table in (late_first, again):
        (row,) = table.collect()
        assert (row.first_landed_at, row.last_landed_at, row.copies) == (T0 + dt.timedelta(hours=9), T0 + dt.timedelta(hours=10), 2)


def test_each_call_without_a_root_starts_afresh(spark, data_root):
    base = str(data_root / "sf0.001")
    counts = [reports.landing_dedup(spark, base).selectExpr("sum(copies)").first()[0] for _ in range(2)]
    assert counts[0] == counts[1] == spark.read.parquet(f"{base}/info_columns.parquet").count()


def test_lines_with_more_than_one_value_go_to_quarantine(spark):
    item = json.dumps({"entry": {"name": "n", "aspects": {}}})  # made-up item
    lines = [item, item + item, item + " tail", item + ",1", "[" + item, "", item + " "]
    stored = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_path string, line_number long, value string")
    loaded = snapshot.load_snapshot(stored)
    assert {r.value for r in loaded.items.collect()} == {item, item + " "}
    assert {r.line_number for r in loaded.quarantine.collect()} == {1, 2, 3, 4, 5}
