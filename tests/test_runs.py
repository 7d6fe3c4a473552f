"""Published runs: a rerun replaces the output as a whole; an unpublished run is never read."""

from __future__ import annotations

from metalog.sinks import jsonl, runs


def test_latest_published_run_wins_and_partial_runs_are_ignored(spark):
    root = f"{runs.job_root(spark, 'runs-check')}/{runs.new_run_id()}"
    assert runs.latest_run(spark, root) is None

    first = spark.createDataFrame([("a",), ("b",)], "item string")
    path1 = jsonl.write_jsonl(first, root)
    assert runs.latest_run(spark, root) == path1

    # A stopped rerun: files written under a new run folder but never published.
    stray = runs.run_path(root, runs.new_run_id())
    spark.createDataFrame([("partial",)], "value string").write.text(stray)
    assert runs.latest_run(spark, root) == path1

    second = spark.createDataFrame([("c",)], "item string")
    path2 = jsonl.write_jsonl(second, root)
    assert runs.latest_run(spark, root) == path2
    assert sorted(r.line for r in jsonl.read_jsonl(spark, runs.latest_run(spark, root)).collect()) == ["c"]
    # The earlier run is left in place, untouched.
    assert sorted(r.line for r in jsonl.read_jsonl(spark, path1).collect()) == ["a", "b"]


def test_single_file_mode_writes_one_ordered_file(spark):
    root = f"{runs.job_root(spark, 'single-file-check')}/{runs.new_run_id()}"
    rows = spark.range(0, 500, numPartitions=7).selectExpr("CAST(id AS STRING) AS item", "id")
    path = jsonl.write_jsonl(rows, root, single_file=True, order_by=["id"])
    files = spark.read.text(path).inputFiles()
    assert len(files) == 1
    with open(files[0].replace("file:", ""), encoding="utf-8") as fh:
        assert fh.read() == "".join(f"{i}\n" for i in range(500))
