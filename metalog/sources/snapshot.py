"""Reader for the stored catalog: the previous import files, one item per line.

Lines are parsed as VARIANT, so every payload survives intact, including
aspects this library knows nothing about (another team's steward aspect, say)
and items of other connectors. Parsing never fails a job: empty, truncated or
otherwise unreadable lines, and items without a string ``entry.name``, go to a
quarantine with their file, line number and reason.

Items written in the older shape carry ``"update_mask": "aspects"`` as a bare
string; it is normalised to an array.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ENTRY_SOURCE_TYPE = "struct<display_name: string, system: string>"

LOADED_COLUMNS = [
    "name", "entry_type", "parent_entry", "fully_qualified_name",
    "aspect_keys", "update_mask", "aspect_types",
]


@dataclass(frozen=True)
class LoadedSnapshot:
    """``items``: one row per distinct readable line; ``quarantine``: the rest."""

    items: DataFrame
    quarantine: DataFrame


def _get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def is_item(v: Column) -> Column:
    """True when the parse ``v`` is an object whose entry.name is a non-empty JSON string.

    Written as one expression over ``v`` on purpose: the optimizer copies a
    filter's inputs into the filter, and a single reference keeps each line
    parsed once there rather than once per test.
    """
    name_json = F.to_json(_get(v, "$.entry.name", "variant"))
    return F.coalesce(name_json.rlike(r'^".+"$'), F.lit(False))


def _reason(value: Column, v: Column) -> Column:
    """Why a line is unusable (evaluated only for the lines that are)."""
    return (
        F.when(F.trim(value) == "", F.lit("empty_line"))
        .when(v.isNull(), F.lit("unparsable_json"))
        .when(~F.ltrim(value).startswith("{"), F.lit("not_an_object"))
        .otherwise(F.lit("missing_entry_name"))
    )


def parsed_lines(snapshot: DataFrame) -> DataFrame:
    """Each line with its VARIANT parse ``v`` (NULL when unreadable).

    Parsing alone would ignore what follows the first value of a line. Wrapped in
    an array with a second element, a line has two elements only if it is one value.
    """
    whole = F.json_array_length(F.concat(F.lit("["), F.col("value"), F.lit(",0]"))) == 2
    return snapshot.select(
        "file_path", "line_number", "value", F.when(whole, F.try_parse_json(F.col("value"))).alias("v")
    )


def quarantined_lines(snapshot: DataFrame) -> DataFrame:
    """Lines that are not usable items, with file, line number and reason."""
    bad = parsed_lines(snapshot).where(~is_item(F.col("v")))
    return bad.select("file_path", "line_number", "value", _reason(F.col("value"), F.col("v")).alias("reason"))


def item_columns(v: Column) -> list[Column]:
    """The loaded item's columns, extracted from its parse ``v``."""
    mask_array = _get(v, "$.update_mask", "array<string>")
    mask_text = _get(v, "$.update_mask", "string")
    aspects = _get(v, "$.entry.aspects", "map<string, variant>")
    empty = F.array().cast("array<string>")
    return [
        _get(v, "$.entry.name", "string").alias("name"),
        _get(v, "$.entry.entry_type", "string").alias("entry_type"),
        _get(v, "$.entry.parent_entry", "string").alias("parent_entry"),
        _get(v, "$.entry.fully_qualified_name", "string").alias("fully_qualified_name"),
        F.coalesce(_get(v, "$.aspect_keys", "array<string>"), empty).alias("aspect_keys"),
        F.coalesce(
            mask_array, F.when(mask_text.isNotNull(), F.array(mask_text)), F.array(F.lit("aspects"))
        ).alias("update_mask"),
        F.coalesce(F.array_sort(F.map_keys(aspects)), empty).alias("aspect_types"),
        _get(v, "$.entry.entry_source", ENTRY_SOURCE_TYPE).alias("entry_source"),
        F.coalesce(aspects, F.create_map().cast("map<string, variant>")).alias("aspects"),
    ]


def named_lines(snapshot: DataFrame, *more: str) -> DataFrame:
    """(name, value) of every readable item line and the columns ``more``, copies kept; for jobs that group by name.

    The name is exploded from an array of one, as a test of a plain column would parse each line twice.
    """
    names = F.transform(F.array("v"), lambda v: F.when(is_item(v), _get(v, "$.entry.name", "string")))
    return parsed_lines(snapshot).select(F.explode(names).alias("name"), *more, "value").where(F.col("name").isNotNull())


def load_snapshot(snapshot: DataFrame) -> LoadedSnapshot:
    """Parse stored item lines; see the module docstring for the rules.

    ``items`` carries the ``LOADED_COLUMNS`` plus ``value`` (the line),
    ``entry_source`` and ``aspects`` (``map<string, variant>``) for syncing.
    Lines equal in value count once; the de-duplication runs on the raw text
    before anything else is extracted.
    """
    good = parsed_lines(snapshot).where(is_item(F.col("v"))).select("value").dropDuplicates(["value"])
    reparsed = good.select("value", F.try_parse_json(F.col("value")).alias("v"))
    items = reparsed.select(*item_columns(F.col("v")), "value")
    return LoadedSnapshot(items=items, quarantine=quarantined_lines(snapshot))
