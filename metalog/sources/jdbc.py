"""Reading metadata straight from a live database over JDBC.

``jdbc_query_scan`` loads a query or table through Spark's JDBC source;
``read_information_schema`` reads one database's ``information_schema``
views and tags the rows with a ``source_id``, giving the same extract shapes
the landed tables have, so every job here runs on either.

No SQL text is ever built from data values: tables are named by ``dbtable``
and restricted with DataFrame predicates, which Spark pushes down to the
database where the dialect allows. ``predicates`` splits a read into parallel
partitions, one per predicate; ``balanced_ranges`` makes them from a histogram
of a whole-number column, so that one large view is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalog import model
from metalog.sources.extracts import Extracts

#: Ranges in which a database counts the values of a column. A relation has at most 1,600 columns, so each position has its own.
BINS = 2_048


def jdbc_query_scan(
    spark: SparkSession,
    url: str,
    *,
    query: str | None = None,
    dbtable: str | None = None,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    predicates: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A query's or table's rows; exactly one of ``query`` and ``dbtable`` is given.

    ``predicates`` (only with ``dbtable``) reads one partition per predicate.
    """
    if (query is None) == (dbtable is None):
        raise ValueError("give exactly one of query and dbtable")
    props = dict(options or {})
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    if predicates:
        if dbtable is None:
            raise ValueError("predicates need dbtable")
        return spark.read.jdbc(url, dbtable, predicates=predicates, properties=props)
    reader = spark.read.format("jdbc").option("url", url)
    reader = reader.option("query", query) if query is not None else reader.option("dbtable", dbtable)
    for key, value in props.items():
        reader = reader.option(key, value)
    return reader.load()


def _cuts(counts: list[tuple[int, int]], parts: int) -> list[int]:
    """The bins, but for the first, at which a new part starts, for parts of about equal counts."""
    total, before, cuts = sum(n for _, n in counts), 0, []
    for i, (place, n) in enumerate(counts):
        if i and before * parts >= (len(cuts) + 1) * total:
            cuts.append(place)
        before += n
    return cuts


def balanced_ranges(spark: SparkSession, url: str, dbtable: str, column: str, parts: int, **connection) -> list[str]:
    """At most ``parts`` predicates on the whole-number ``column`` that share a table's rows out about equally.

    Every row meets exactly one, rows without a value the first. The database counts the rows of up to BINS
    equal ranges between the least and the greatest value. All numbers in a predicate are such bounds.
    ``connection`` is passed to :func:`jdbc_query_scan`. A table without values gives no predicates.
    """
    ends = jdbc_query_scan(spark, url, query=f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {dbtable}", **connection).first()
    if ends is None or ends[0] is None:
        return []
    low, width = int(ends[0]), (int(ends[1]) - int(ends[0])) // BINS + 1
    binned = f"SELECT ({column} - ({low})) / {width} AS bin FROM {dbtable} WHERE {column} IS NOT NULL"
    counts = jdbc_query_scan(spark, url, query=f"SELECT bin, COUNT(*) AS n FROM ({binned}) binned GROUP BY bin", **connection)
    bounds = [low + width * cut for cut in _cuts(sorted((int(r[0]), int(r[1])) for r in counts.collect()), parts)]
    if not bounds:
        return []
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(bounds, bounds[1:])]
    return [f"{column} < {bounds[0]} OR {column} IS NULL", *inner, f"{column} >= {bounds[-1]}"]


def read_information_schema(
    spark: SparkSession,
    url: str,
    source_id: int,
    sources: DataFrame,
    *,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    schema_prefix: str = "information_schema",
    options: dict[str, str] | None = None,
    parts: int = 1,
) -> Extracts:
    """One live database's metadata as extracts tagged with ``source_id``.

    ``sources`` is the registry the export joins against. Rows get the read
    time as both capture and landing time. The columns view, by far the largest, is read
    by up to ``parts`` tasks, each with its own range of column positions.
    """
    connection = {"user": user, "password": password, "driver": driver, "options": options}

    def scan(view: str, predicates: list[str] | None = None) -> DataFrame:
        return jdbc_query_scan(spark, url, dbtable=f"{schema_prefix}.{view}", predicates=predicates, **connection)

    ranges = balanced_ranges(spark, url, f"{schema_prefix}.columns", '"ordinal_position"', parts, **connection) if parts > 1 else None

    now = F.current_timestamp()
    tag = F.lit(source_id).cast("bigint").alias("source_id")

    def shaped(df: DataFrame, schema) -> DataFrame:
        cols = []
        for f in schema.fields:
            if f.name == "source_id":
                cols.append(tag)
            elif f.name in ("captured_at", "landed_at"):
                cols.append(now.alias(f.name))
            elif f.name in df.columns:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        return df.select(*cols)

    return Extracts(
        sources=sources,
        schemata=shaped(scan("schemata"), model.INFO_SCHEMATA),
        tables=shaped(scan("tables"), model.INFO_TABLES),
        columns=shaped(scan("columns", ranges), model.INFO_COLUMNS),
    )
