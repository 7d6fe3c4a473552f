"""Comparing relations across databases: copies of a database that drifted apart, and copied tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalog import model
from metalog.functions import identifiers as ids
from metalog.functions.types import metadata_type
from metalog.operators import objects as obj
from metalog.operators.joins import join_dimension
from metalog.sinks import runs
from metalog.sources.extracts import Extracts, load_extracts

RELATION = ["database", "schema_name", "table_name", "kind"]


def database_drift(ext: Extracts) -> DataFrame:
    """Relations of databases that several servers hold under one name, and the fields they disagree on.

    ``held_by`` lists the servers' source ids that have the relation. ``differing_fields`` lists
    fields that some of these lack or define otherwise. Databases without any landed schema are
    unknown and take no part.
    """
    known = ext.sources.join(ext.schemata.select("source_id").distinct(), "source_id", "left_semi")
    copies = known.groupBy("database").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    relations = join_dimension(obj.catalog_objects(ext, kinds=("table", "view")), copies, "database", small=ext.fits_broadcast("sources"))
    digest = F.md5(F.to_json("fields").cast("binary"))
    relations = runs.materialize(relations.select(*RELATION, "copies", "source_id", "fields", digest.alias("digest")), "same-name-relations")
    held = relations.groupBy(*RELATION, "copies").agg(
        F.array_sort(F.collect_set("source_id")).alias("held_by"), (F.min("digest") < F.max("digest")).alias("unlike")
    )

    # Only relations whose field lists are not all alike can disagree on a field.
    shared = held.where(F.col("unlike") & (F.size("held_by") > 1)).select(*RELATION, F.size("held_by").alias("holders"))
    fields = relations.join(shared, RELATION, "left_semi").select(*RELATION, "source_id", F.explode("fields").alias("f"))
    definition = F.struct("f.mode", "f.dataType", "f.metadataType")
    one_side = fields.groupBy(*RELATION, "source_id", F.col("f.name").alias("field")).agg(F.array_sort(F.collect_set(definition)).alias("d"))
    sides = one_side.groupBy(*RELATION, "field").agg(F.count(F.lit(1)).alias("n"), F.min("d").alias("least"), F.max("d").alias("most"))
    differing = sides.join(shared, RELATION).where("n < holders OR NOT least <=> most")
    listed = differing.groupBy(*RELATION).agg(F.array_sort(F.collect_list("field")).alias("differing_fields"))
    return held.join(listed, RELATION, "left").select(
        *RELATION, "copies", "held_by", F.coalesce("differing_fields", F.array().cast("array<string>")).alias("differing_fields")
    )


def same_name_database_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where databases of one name on several servers, such as test and production, differ."""
    return database_drift(load_extracts(spark, base_dir))


def relation_families(ext: Extracts) -> DataFrame:
    """Tables and views that share their set of column names with another one.

    A family may hold a large share of all relations, so families are counted by
    map-side aggregation and joined back, never gathered.
    """
    names = F.array_sort(F.array_distinct(F.transform("fields", lambda f: f["name"])))
    typed = F.transform("fields", lambda f: F.struct(f["name"].alias("n"), metadata_type(f["dataType"], model.CORRECTED).alias("t")))
    digest = lambda column: F.sha2(F.to_json(column), 256)
    objects = obj.catalog_objects(ext, kinds=("table", "view")).select(
        "source_id", "schema_name", "table_name", "kind", ids.resource_name().alias("name"),
        F.size(names).cast("long").alias("n_columns"),
        digest(names).alias("columns"),
        digest(F.array_sort(F.array_distinct(typed))).alias("typed_columns"),
    )
    objects = runs.materialize(objects, "relation-columns")
    per_source = objects.groupBy("columns", "source_id").agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("n"))
    families = per_source.groupBy("columns").agg(
        F.min("name").alias("family"), F.sum("n").alias("members"), F.count(F.lit(1)).alias("databases")
    ).where("members > 1")
    twins = objects.groupBy("columns", "typed_columns").agg(F.count(F.lit(1)).alias("type_twins"))
    return objects.join(families, "columns").join(twins, ["columns", "typed_columns"]).select(
        "source_id", "schema_name", "table_name", "kind", "name", "n_columns", "family", "members", "databases", "type_twins"
    )


def copied_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copied, staged and backup tables: relations with the same column names, within and across databases."""
    return relation_families(load_extracts(spark, base_dir))
