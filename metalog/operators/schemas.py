"""Schema-level operators over the ``information_schema.schemata`` extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metalog import model
from metalog.functions.types import is_user_schema


def distinct_schemas(schemata: DataFrame) -> DataFrame:
    """One row per (source_id, schema_name) with the number of landed copies.

    Names compare exactly: case, blanks and Unicode matter.
    """
    return schemata.groupBy("source_id", "schema_name").agg(F.count(F.lit(1)).alias("copies"))


def scan_schemas(schemata: DataFrame, profile: model.Profile | str = model.COMPAT) -> DataFrame:
    """Each source's user schemas, system schemas and repeated rows removed.

    The filter runs before the de-duplication so that the shuffle carries only
    user schemas; schemas without relations are kept.
    """
    return (
        schemata.select("source_id", "schema_name")
        .where(is_user_schema(F.col("schema_name"), profile))
        .distinct()
    )


def filter_system_schemas(schemata: DataFrame) -> DataFrame:
    """For every schema name seen: kept under each rule, and in how many sources."""
    return (
        schemata.groupBy("schema_name")
        .agg(F.countDistinct("source_id").alias("sources"))
        .select(
            "schema_name",
            is_user_schema(F.col("schema_name"), model.COMPAT).alias("kept"),
            is_user_schema(F.col("schema_name"), model.CORRECTED).alias("kept_corrected"),
            "sources",
        )
    )
