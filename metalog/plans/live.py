"""Exporting one live database in one call: read its metadata over JDBC, write its import items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metalog import model
from metalog.plans import export
from metalog.sinks import runs
from metalog.sources.jdbc import read_information_schema

#: Tasks that read the columns view at once; each holds one connection to the database.
READERS = 8


def database_export(
    spark: SparkSession,
    url: str,
    host: str,
    database: str,
    project: str,
    location: str,
    entry_group: str,
    *,
    port: int = 5432,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = "org.postgresql.Driver",
    readers: int = READERS,
    profile: model.Profile | str = model.COMPAT,
    output_root: str | None = None,
) -> DataFrame:
    """Export the database behind ``url`` as import items for an entry group, and write them as JSON Lines.

    ``host``, ``port`` and ``database`` name it in the catalog. The items are those that
    ``export.catalog_export`` makes from a landed extract of the same database.
    """
    source = (1, host, port, database, project, location, entry_group, None, None)
    registry = spark.createDataFrame([source], model.DB_SOURCES)
    extracts = read_information_schema(spark, url, 1, registry, user=user, password=password, driver=driver, parts=readers)
    root = output_root or runs.job_root(spark, "database_export")
    return export.catalog_export(spark, extracts, profile, root)
