"""Relation- and column-level operators over ``tables`` and ``columns`` extracts.

The column extract is the large table (millions of rows per thousand
databases). Every operator here shuffles it exactly once, keyed by the
relation triple ``(source_id, table_schema, table_name)``, and only after a
map-side pre-aggregation: ``collect_set`` of each relation's distinct column
rows collapses retried copies inside each map task before anything crosses the
network. No relation key is hot, since PostgreSQL caps a relation at 1,600
columns. The relation side is grouped on the same triple, so the join between
the two reads co-partitioned inputs and adds no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metalog import model
from metalog.functions.types import field_mode, metadata_type, metadata_type_of_upper
from metalog.operators.joins import join_dimension

TRIPLE = ["source_id", "table_schema", "table_name"]
COLUMN_PARTS = ["column_name", "ordinal_position", "data_type", "is_nullable"]


def kind_of(table_type: Column) -> Column:
    """'BASE TABLE' is a table, 'VIEW' a view; any other spelling has no kind."""
    expr = None
    for table_type_value, kind in model.TABLE_TYPE_KIND.items():
        cond = table_type == F.lit(table_type_value)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def exported_relation_rows(tables: DataFrame) -> DataFrame:
    """(source_id, table_schema, table_name, kind) of every exported-kind row, copies kept."""
    return tables.where(F.col("table_type").isin(*model.TABLE_TYPE_KIND)).select(
        *TRIPLE, kind_of(F.col("table_type")).alias("kind")
    )


def distinct_by_triple(rows: DataFrame, value: str) -> DataFrame:
    """De-duplicate ``(triple, value)`` rows, leaving the result hash-partitioned by triple."""
    return rows.groupBy(*TRIPLE).agg(F.collect_set(value).alias("_values")).select(
        *TRIPLE, F.explode("_values").alias(value)
    )


def filter_relations(tables: DataFrame) -> DataFrame:
    """Distinct relations of the two exported kinds, labelled 'table' or 'view'."""
    return distinct_by_triple(exported_relation_rows(tables), "kind")


def restrict_to_schemas(relations: DataFrame, user_schemas: DataFrame) -> DataFrame:
    """Keep relations whose (source_id, table_schema) is a listed user schema."""
    keys = user_schemas.select("source_id", F.col("schema_name").alias("table_schema"))
    return join_dimension(relations, keys, ["source_id", "table_schema"], "left_semi")


def column_sets(columns: DataFrame) -> DataFrame:
    """One row per relation triple with the set of its distinct column rows.

    ``collect_set`` pre-aggregates in each map task, so repeated rows are
    dropped before the shuffle, however many copies landed.
    """
    return columns.groupBy(*TRIPLE).agg(
        F.collect_set(F.struct(*[F.col(c) for c in COLUMN_PARTS])).alias("columns")
    )


def _explode_columns(df: DataFrame, *keep: str) -> DataFrame:
    return df.select(*TRIPLE, *keep, F.explode("columns").alias("_c")).select(
        *TRIPLE, *keep, *[F.col("_c." + c).alias(c) for c in COLUMN_PARTS]
    )


def join_columns_tables(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Distinct column rows joined to their relation rows, carrying every table_type.

    A relation listed under two types yields its columns once per type.
    """
    types = distinct_by_triple(tables.select(*TRIPLE, "table_type"), "table_type")
    joined = types.join(column_sets(columns), TRIPLE, "inner")
    return _explode_columns(joined, "table_type").select(
        *TRIPLE, "table_type", *COLUMN_PARTS
    )


def scan_relation_columns(tables: DataFrame, columns: DataFrame, table_type: str) -> DataFrame:
    """Distinct columns of relations that have a row of exactly ``table_type``.

    All schemas and sources; columns without a relation row are absent.
    """
    rels = tables.where(F.col("table_type") == F.lit(table_type)).select(*TRIPLE).distinct()
    sets = column_sets(columns).join(rels, TRIPLE, "left_semi")
    return _explode_columns(sets).select(*TRIPLE, *COLUMN_PARTS)


def scan_table_columns(tables: DataFrame, columns: DataFrame) -> DataFrame:
    return scan_relation_columns(tables, columns, "BASE TABLE")


def scan_view_columns(tables: DataFrame, columns: DataFrame) -> DataFrame:
    return scan_relation_columns(tables, columns, "VIEW")


def relation_columns(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Each exported-kind relation with the set of its distinct column rows."""
    return filter_relations(tables).join(column_sets(columns), TRIPLE, "inner")


def project_fields(
    tables: DataFrame, columns: DataFrame, profile: model.Profile | str = model.COMPAT
) -> DataFrame:
    """Each table or view column packed as its catalog field."""
    rows = _explode_columns(relation_columns(tables, columns), "kind")
    return rows.select(
        *TRIPLE,
        "kind",
        "ordinal_position",
        F.struct(
            F.col("column_name").alias("name"),
            field_mode(F.col("is_nullable")).alias("mode"),
            F.col("data_type").alias("dataType"),
            metadata_type(F.col("data_type"), profile).alias("metadataType"),
        ).alias("field"),
    )


def ordered_fields(column_set: Column, profile: model.Profile | str = model.COMPAT) -> Column:
    """Turn a set of column rows into the ordered field list.

    Sorted by ordinal_position, then name, mode, dataType and metadataType in
    binary order with NULL first; repeated positions are kept. The metadataType follows
    from the dataType, so it is found after sorting.
    """
    keyed = F.transform(
        column_set,
        lambda c: F.struct(
            c["ordinal_position"].alias("pos"),
            c["column_name"].alias("name"),
            field_mode(c["is_nullable"]).alias("mode"),
            c["data_type"].alias("dataType"),
            F.upper(c["data_type"]).alias("upper"),
        ),
    )
    return F.transform(
        F.array_sort(keyed),
        lambda f: F.struct(
            f["name"].alias("name"),
            f["mode"].alias("mode"),
            f["dataType"].alias("dataType"),
            metadata_type_of_upper(f["upper"], profile).alias("metadataType"),
        ),
    )


def collect_fields(
    tables: DataFrame, columns: DataFrame, profile: model.Profile | str = model.COMPAT
) -> DataFrame:
    """One row per exported-kind relation with its ordered field list (no schema filter)."""
    rel = relation_columns(tables, columns)
    return rel.select(
        *TRIPLE, "kind", ordered_fields(F.col("columns"), profile).alias("fields")
    ).select(*TRIPLE, "kind", F.size("fields").alias("n_fields"), "fields")
