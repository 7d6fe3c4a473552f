"""Removing passages that an earlier document already holds.

Seed: of the nine runs of five words inside each window of thirteen, the one with
the least hash is the window's anchor, so equal windows have equal anchors
wherever they stand. Documents are joined on anchors that more than one of them
holds. Extend: around such an anchor every window that holds it is taken, to both
sides, and the document with the least key is found for each window. Overlapping
windows that an earlier document holds join into maximal repeats, whose words go.

Anchors and windows are only counted and reduced to a least key, never gathered
by value, so a passage that many documents share costs one row for each of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metalog.sinks.runs import materialize

from .columns import byte_slices
from .word_hashes import hash_runs, hash_words

WINDOW = 13
SEED = 5


def _windows(words: np.ndarray) -> np.ndarray:
    """The hash of each window of a text, given its words' hashes."""
    return hash_runs(words, WINDOW).view(np.int64)


def _anchors(words: np.ndarray) -> np.ndarray:
    """The hash of each window's anchor."""
    seeds = hash_runs(words, SEED)
    n = max(0, len(words) - WINDOW + 1)
    anchors = seeds[:n].copy()
    for i in range(1, WINDOW - SEED + 1):
        np.minimum(anchors, seeds[i : i + n], out=anchors)
    return anchors.view(np.int64)


def _emit(
    df: DataFrame, name: str, pick: Callable[[bytes, np.ndarray], np.ndarray], given: str | None = None
) -> DataFrame:
    """Rows of (``name``, key): the distinct numbers that ``pick`` finds in each text."""
    key = df.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in byte_slices(b)):
            lists = part.column(given) if given else [None] * part.num_rows
            found, rows = [np.zeros(0, np.int64)], []
            for i, (text, own) in enumerate(zip(part.column("text"), lists, strict=True)):
                if given and not own.is_valid:
                    continue
                numbers = pick((text.as_py() or "").encode(), own.values.to_numpy() if given else None)
                found.append(np.unique(numbers))
                rows.append(np.full(len(found[-1]), i))
            where = pa.array(np.concatenate([np.zeros(0, np.int64), *rows]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), part.column("key").take(where)], names=[name, "key"])

    return df.mapInArrow(run, f"{name} long, key {key}")


def _among(numbers: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of ``numbers`` are in ``wanted``, which is not empty; for short lists faster than numpy's own test."""
    wanted = np.sort(wanted)
    return wanted[np.minimum(np.searchsorted(wanted, numbers), len(wanted) - 1)] == numbers


def _seeded_windows(text: bytes, shared: np.ndarray) -> np.ndarray:
    words = hash_words(text)
    return _windows(words)[_among(_anchors(words), shared)]


def earlier_windows(source: DataFrame) -> DataFrame:
    """``key`` and ``windows``: hashes of the windows that also start in a document with a smaller key.

    The shared anchors and the result are written down, so that each step's shuffle files can go
    before the next one makes its own.
    """
    texts = source.select("key", "text")
    anchors = _emit(texts, "anchor", lambda text, _: _anchors(hash_words(text)))
    shared = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    seeds = anchors.join(shared, "anchor", "left_semi").groupBy("key").agg(F.collect_list("anchor").alias("anchors"))
    seeds = materialize(seeds, "shared-anchors")
    windows = _emit(texts.join(seeds, "key"), "window", _seeded_windows, "anchors")
    first = windows.groupBy("window").agg(F.min("key").alias("first"))
    later = windows.join(first, "window").where(F.col("first") < F.col("key"))
    return materialize(later.groupBy("key").agg(F.collect_list("window").alias("windows")), "repeated-windows")


def remove_repeats(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``row``, ``n_words``, ``n_removed``, ``kept`` and ``text``, the input: each text without its repeats.

    In ``kept`` single spaces separate the words.

    ``row`` is a struct of the other columns of ``docs``, ``key`` included.
    Windows are judged on the input, so the copies of a passage go from all
    documents but the one with the least key. A null or empty text has no words.
    Rows that repeat a key are cleaned alike and keep what only they hold.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text))
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), others.alias("row"))
    kind = source.schema["row"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in byte_slices(b)):
            out = []
            for raw, own in zip(part.column("text"), part.column("windows"), strict=True):
                body = (raw.as_py() or "").encode()
                words = body.split()
                removed = 0
                if own.is_valid:
                    starts = np.flatnonzero(_among(_windows(hash_words(body)), own.values.to_numpy()))
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + WINDOW, -1)
                    stays = np.cumsum(edges[:-1]) == 0
                    removed = len(words) - int(stays.sum())
                    words = [words[i] for i in np.flatnonzero(stays)]
                out.append((len(words) + removed, removed, b" ".join(words).decode()))
            n_words, n_removed, kept = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(n_words), pa.array(n_removed), pa.array(kept), part.column("text")], names=["row", "n_words", "n_removed", "kept", "text"]
            )

    joined = source.join(earlier_windows(source), "key", "left")
    return joined.mapInArrow(run, f"row {kind}, n_words long, n_removed long, kept string, text string")
