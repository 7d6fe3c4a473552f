"""Curated tables: one row per distinct landed row, idempotent under reruns and overlaps."""

from __future__ import annotations

import datetime as dt

import oracle
from metalog import model
from metalog.operators.curate import CURATED_KEYS, count_landings, merge_landed
from metalog.plans import reports
from metalog.sinks import runs



def test_curated_columns_match_grouping_and_rerun_changes_nothing(spark, data_root):
    base = str(data_root / "odd")
    root = f"{runs.job_root(spark, 'dedup-check')}/{runs.new_run_id()}"
    first = oracle.spark_rows(reports.landing_dedup(spark, base, root))
    assert not oracle.diff(first, oracle.duckdb_rows(base, oracle.reference_sql("landing_dedup")))
    again = oracle.spark_rows(reports.landing_dedup(spark, base, root))
    assert not oracle.diff(again, first)


def test_late_retry_adds_copies_and_overlap_does_not(spark):
    t0 = dt.datetime(2026, 12, 1, 1, 0)
    keys = CURATED_KEYS["info_schemata"]

    def rows(*landed):
        # made-up schema rows; only landed_at differs between copies
        return spark.createDataFrame(
            [(1, "public", None, t0, t) for t in landed], model.INFO_SCHEMATA
        )

    a = merge_landed(None, rows(t0 + dt.timedelta(minutes=5)), keys)
    b = merge_landed(a, rows(t0 + dt.timedelta(minutes=5), t0 + dt.timedelta(hours=9)), keys)
    c = merge_landed(b, rows(t0 + dt.timedelta(hours=9)), keys)
    (row,) = c.collect()
    assert row.copies == 2
    assert row.first_landed_at == t0 + dt.timedelta(minutes=5)
    assert row.last_landed_at == t0 + dt.timedelta(hours=9)


def test_landed_rows_are_shuffled_once_and_without_their_copies(spark):
    t0 = dt.datetime(2026, 12, 1, 1, 0)
    keys = CURATED_KEYS["info_schemata"]
    # made-up schema rows: one landed 3,000 times at two instants, one once
    many = [(1, "public", None, t0, t0 + dt.timedelta(minutes=i % 2)) for i in range(3000)]
    landed = spark.createDataFrame([*many, (1, "sales", None, t0, t0)], model.INFO_SCHEMATA).coalesce(1)
    assert count_landings(landed, keys).count() == 3
    merged = merge_landed(None, landed, keys)
    found = {r.schema_name: (r.copies, [n for _, n in r.landings]) for r in merged.collect()}
    assert found == {"public": (3000, [1500, 1500]), "sales": (1, [1])}
    plan = merge_landed(None, landed, keys)._jdf.queryExecution().executedPlan()
    assert plan.toString().count("Exchange hashpartitioning") == 1
