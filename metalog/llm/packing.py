"""Packing documents into training sequences of a fixed length.

Each document's ids, closed by a separator, are cut into full sequences and a
rest of short pieces. The rests of one batch are dealt over windows by multiway
differencing: partial partitions are merged so that the fullest windows of one
meet the emptiest of the other, which leaves near-equal windows. If a window
exceeds the capacity, the batch is dealt again over more windows.

Every batch is packed where it is read, so nothing is shuffled and a lost task
is simply repeated with the same result.
"""

from __future__ import annotations

import heapq
from array import array
from bisect import insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from . import bpe
from .columns import byte_slices, keyed_text

CAPACITY = 2048
#: Longest piece of a document's rest; shorter pieces give more even windows.
PIECE = 512
SEPARATOR = 1

Window = tuple[int, int, list[int]]  # tokens, a number that breaks ties, pieces


def _merge(a: list[Window], b: list[Window], count: int) -> list[Window]:
    """Two partial partitions into one of at most ``count`` windows, both sorted by tokens.

    Where both have a window to give, the emptiest of ``a`` takes the fullest of
    those that ``b`` has left over.
    """
    if len(a) < len(b):
        a, b = b, a
    shared = max(0, len(a) + len(b) - count)
    joined = [(x[0] + y[0], x[1], x[2] + y[2]) for x, y in zip(a[:shared], reversed(b[:shared]), strict=True)]
    out = a[shared:]
    for window in (*joined, *b[shared:]):
        insort(out, window)
    return out


def balance(lengths: list[int], count: int) -> list[Window]:
    """Deal pieces over ``count`` windows by the differencing method of Karmarkar and Karp."""
    heap = [(-n, i, [(n, i, [i])]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, i, a), (_, j, b) = heapq.heappop(heap), heapq.heappop(heap)
        merged = _merge(a, b, count)
        least = merged[0][0] if len(merged) == count else 0
        heapq.heappush(heap, (least - merged[-1][0], min(i, j), merged))
    return heap[0][2] if heap else []


def fill_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pieces of each window; no window exceeds ``capacity``, which no piece may exceed."""
    count = -(-sum(lengths) // capacity)
    while True:
        windows = balance(lengths, count)
        if not windows or windows[-1][0] <= capacity:
            return [w[2] for w in windows]
        count += max(1, count // 256)


def pack(docs: DataFrame, key: str, text: str, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece: where it comes from, its ids and its place in a sequence.

    Columns: ``key``, ``start``, ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id``, ``offset``. A null or empty text is its
    separator alone. Repeated rows are packed each.
    """
    names = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    source = keyed_text(docs, key, text)
    key_type = source.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.load(vocabulary)
        end = array("I", [SEPARATOR]).tobytes()
        sequence = TaskContext.get().partitionId() << 33
        for part in (p for b in batches for p in byte_slices(b)):
            row: list[int] = []
            start: list[int] = []
            ids: list[bytes] = []
            total: list[int] = []
            place: list[tuple[int, int]] = []
            rest: list[int] = []
            for i, t in enumerate(part.column("text").to_pylist()):
                codes = b"".join(encoder.encode(t or "")) + end
                n = len(codes) // 4
                full = n - n % capacity
                for at in [*range(0, full, capacity), *range(full, n, PIECE)]:
                    stop = at + capacity if at < full else min(at + PIECE, n)
                    if at < full:
                        place.append((sequence, 0))
                        sequence += 1
                    else:
                        rest.append(len(row))
                        place.append((0, 0))
                    row.append(i)
                    start.append(at)
                    ids.append(codes[4 * at : 4 * stop])
                    total.append(n)
            for window in fill_windows([len(ids[p]) // 4 for p in rest], capacity):
                offset = 0
                for p in sorted(window):
                    place[rest[p]] = (sequence, offset)
                    offset += len(ids[rest[p]]) // 4
                sequence += 1
            columns = [
                part.column("key").take(pa.array(row, pa.int64())),
                pa.array(start, pa.int64()),
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array(ids, pa.binary()),
                pa.array(total, pa.int64()),
                pa.array([s for s, _ in place], pa.int64()),
                pa.array([o for _, o in place], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return source.mapInArrow(
        run, f"key {key_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    ).withColumnRenamed("key", key)
