"""Reading id and text columns batch by batch inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes handed on at once; a batch of many long texts is cut into slices of about this size.
SLICE_BYTES = 4 << 20


def keyed_text(df: DataFrame, key: str, text: str) -> DataFrame:
    """Only the key and the text, under fixed names, so that other columns cannot clash."""
    return df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))


def byte_slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices that hold about ``limit`` text bytes each, at least one row."""
    sizes = pc.binary_length(batch.column(text)).to_pylist()
    start = size = 0
    for i, n in enumerate(sizes):
        if size and size + (n or 0) > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def per_text(
    df: DataFrame, schema: str, make: Callable[[], Callable[[str], tuple]], null: str | None = ""
) -> DataFrame:
    """One output row for each input row: the key, then what ``make()(text)`` returns.

    ``make`` runs once in each task and returns the function of one text. A null
    text is passed on as ``null``. ``schema`` lists the columns after the key.
    """
    key = df.schema["key"].dataType.simpleString()
    full = f"key {key}, {schema}"
    names = [f.name for f in df.sparkSession.createDataFrame([], full).schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = make()
        for whole in batches:
            for part in byte_slices(whole):
                rows = [one(null if t is None else t) for t in part.column("text").to_pylist()]
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("key"), *columns], names=names)

    return df.mapInArrow(run, full)
