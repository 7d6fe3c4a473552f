"""JSON Lines output: serialise items, write them as UTF-8 text, read them back.

Items are written as part files by every task in parallel. The single-file
mode exists because some consumers want one ordered file; it necessarily
funnels every line through one writer task, so it is opt-in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalog.sinks import runs


def write_jsonl(
    lines: DataFrame,
    root: str,
    column: str = "item",
    single_file: bool = False,
    order_by: list[str] | None = None,
    run_id: str | None = None,
) -> str:
    """Write one JSON document per line to a new published run of ``root``.

    ``single_file`` writes exactly one file, in ``order_by`` order if given.
    Returns the run folder.
    """
    if single_file:
        out = lines.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
        out = out.select(F.col(column).alias("value"))
    else:
        out = lines.select(F.col(column).alias("value"))
    return runs.write_run(out, root, "text", run_id=run_id, options={"lineSep": "\n"})


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written folder, one row per line, as column ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


ITEM_HEAD = "struct<entry: struct<name: string, parent_entry: string, entry_type: string>>"


def item_heads(lines: DataFrame, column: str = "line") -> DataFrame:
    """(name, kind, parent_entry, item) parsed back from item lines."""
    head = F.from_json(F.col(column), ITEM_HEAD)
    return lines.select(
        head["entry"]["name"].alias("name"),
        F.regexp_extract(head["entry"]["entry_type"], r"-(instance|database|schema|table|view)$", 1).alias("kind"),
        head["entry"]["parent_entry"].alias("parent_entry"),
        F.col(column).alias("item"),
    )
