"""Landed extracts as one stream, and the append-only row state a stream job keeps.

A landing zone holds one folder per extract table (``info_schemata``,
``info_tables``, ``info_columns``); new Parquet files arrive as extracts land.
The three file streams are read with their declared schemas and unioned into
one envelope, tagged by ``extract``, so one streaming query with one
checkpoint sees every arrival.

Each micro-batch is read once: its rows are appended to a row state under the job's state
root, a stored table that finds rows by extract, source and schema, and whatever else a job
asks about the batch is answered from there. A batch reads back only what lies near the keys
it touches, however long the history is, and one that is replayed after a stop is appended
once. The envelope and the row state hold the columns that the stream jobs use (``USED``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalog import model
from metalog.sinks.keyed import KeyedTable

EXTRACTS = ("info_schemata", "info_tables", "info_columns")
RELATION = ["source_id", "table_schema", "table_name"]
USED = {
    "info_schemata": ["source_id", "schema_name"],
    "info_tables": [*RELATION, "table_type"],
    "info_columns": [*RELATION, "column_name", "ordinal_position", "data_type", "is_nullable"],
}
ROWS = (
    "extract string, source_id bigint, schema_name string, table_name string, table_type string, "
    "column_name string, ordinal_position int, data_type string, is_nullable string, step bigint"
)


def envelope(parts: dict[str, DataFrame]) -> DataFrame:
    """The used columns of all extracts' rows in one table; ``extract`` tags rows, every schema stands in ``schema_name``."""
    tagged = [
        rows.select(F.lit(name).alias("extract"), *USED[name]).withColumnRenamed("table_schema", "schema_name")
        for name, rows in parts.items()
    ]
    out = tagged[0]
    for rows in tagged[1:]:
        out = out.unionByName(rows, allowMissingColumns=True)
    return out


def split_envelope(rows: DataFrame) -> dict[str, DataFrame]:
    """The rows of each extract, with its used columns under their own names."""
    own_name = lambda c: F.col("schema_name").alias(c) if c == "table_schema" else F.col(c)
    return {name: rows.where(F.col("extract") == name).select(*map(own_name, USED[name])) for name in EXTRACTS}


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The three landed extract streams as one envelope."""
    streams = {}
    for name in EXTRACTS:
        reader = spark.readStream.schema(model.TABLE_SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        streams[name] = reader.parquet(f"{landing_dir.rstrip('/')}/{name}")
    return envelope(streams)


def row_state(spark: SparkSession, state_root: str) -> KeyedTable:
    """The rows that have landed so far, with the number of their batch in ``step``."""
    return KeyedTable(spark, f"{state_root}/landed", ROWS, ("extract", "source_id", "schema_name"))


def append_batch(batch: DataFrame, state_root: str, epoch_id: int) -> DataFrame:
    """Append an envelope to the row state, unless an earlier attempt at this batch did; return its rows as stored."""
    state = row_state(batch.sparkSession, state_root)
    columns = [c.split()[0] for c in ROWS.split(", ")]
    state.append(batch.withColumn("step", F.lit(epoch_id).cast("bigint")).select(*columns), epoch_id)
    return state.read().where(F.col("step") == epoch_id)


def append_rows(parts: dict[str, DataFrame], state_root: str, epoch_id: int) -> None:
    """Append a batch that is given as the rows of each extract."""
    append_batch(envelope(parts), state_root, epoch_id)


def read_rows(spark: SparkSession, state_root: str, name: str, pairs: DataFrame) -> DataFrame:
    """Rows of extract ``name``, those of the schemas ``pairs`` (``source_id``, ``schema_name``) among others."""
    keys = pairs.select(F.lit(name).alias("extract"), "source_id", "schema_name")
    return split_envelope(row_state(spark, state_root).read(keys))[name]


def touched_schemas(batch: DataFrame) -> DataFrame:
    """Distinct (source_id, schema_name) pairs that an envelope touches through any extract."""
    return batch.select("source_id", "schema_name").distinct()


def touched_relations(parts: dict[str, DataFrame]) -> DataFrame:
    """Distinct relation triples a batch touches through the table or column extract."""
    return parts["info_tables"].select(*RELATION).unionByName(parts["info_columns"].select(*RELATION)).distinct()
