"""Readers for the landed metadata extracts, always with declared schemas.

Each extract is one Parquet dataset named after its table under a base folder
(any Hadoop URI). Declaring the schema keeps a job from inferring types per file
and lets Parquet prune columns and push filters down to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from metalog import model


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one extract table of ``base_dir`` with its declared schema."""
    schema = model.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Extracts:
    """The four extract tables a catalog export reads."""

    sources: DataFrame
    schemata: DataFrame
    tables: DataFrame
    columns: DataFrame
    _fits: dict = field(default_factory=dict, compare=False, repr=False)

    def fits_broadcast(self, table: str) -> bool:
        """Whether extract ``table`` (and so anything filtered or de-duplicated from it)
        is small enough to broadcast; counted once per Extracts."""
        from metalog.operators.joins import fits_broadcast

        if table not in self._fits:
            self._fits[table] = fits_broadcast(getattr(self, table))
        return self._fits[table]


def load_extracts(spark: SparkSession, base_dir: str | Extracts) -> Extracts:
    """The extracts of a folder. Extracts that a job is given instead, such as a live database's, are passed on."""
    if isinstance(base_dir, Extracts):
        return base_dir
    return Extracts(
        sources=read_table(spark, base_dir, "db_sources"),
        schemata=read_table(spark, base_dir, "info_schemata"),
        tables=read_table(spark, base_dir, "info_tables"),
        columns=read_table(spark, base_dir, "info_columns"),
    )
