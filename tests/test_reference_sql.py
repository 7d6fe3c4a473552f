"""Every job that has reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

import oracle
from metalog.plans import export, reports, sync
from metalog.plans.reference import available

MODULES = (export, reports, sync)
# Stream jobs are compared with their batch reference in the entry-point tests.
BATCH_ONLY = {"stream_catalog_export", "stream_extract_validation", "stream_sync_actions"}

# Queries whose listed columns hold JSON text, compared parsed.
JSON_COLUMNS = {
    "catalog_export": [3], "root_entries": [3], "schema_entries": [3], "table_entries": [3],
    "view_entries": [3], "serialize_items": [1], "jsonl_sink": [0], "single_database_export": [3],
    "catalog_export_corrected": [3], "marker_aspect": [8], "merge_aspects": [8], "import_items": [8],
    "delta_export": [2], "schema_aspect": [4],
}


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", [n for n in available() if n not in BATCH_ONLY])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    base = str(data_root / scale)
    got = oracle.spark_rows(job(name)(spark, base))
    want = oracle.duckdb_rows(base, oracle.reference_sql(name))
    if name in JSON_COLUMNS:
        got = oracle.parsed_json(got, JSON_COLUMNS[name])
        want = oracle.parsed_json(want, JSON_COLUMNS[name])
    assert not oracle.diff(got, want), oracle.diff(got, want)
