"""Linking documents whose sets of word n-grams are nearly equal.

Documents with equal sets are one class. Each set is sorted, rare n-grams first, so
that a pair of classes that is similar enough must share one of the first few (the
prefix), while passages that many documents hold stand behind it.

Each class is first held against the most central class under its n-grams, which
gathers groups of near copies without a pair for each two of them. Classes still in
different components meet in tiles: one n-gram, a band of set sizes and a block of
classes, so that a common n-gram is spread over many tasks. Where two sets first
share an n-gram, what stands behind it in the shorter rest bounds their overlap, and
bitmap signatures bound it by counting bits; only pairs that pass both are held
against each other exactly. No link between components is lost.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metalog.sinks.runs import materialize

from .columns import byte_slices, keyed_text
from .word_hashes import hash_runs, hash_words, mix

NGRAM = 4
#: Percent of the union that the intersection must reach.
PERCENT = 85
#: Longs of a signature; 64 bits each.
SIGNATURE = 8
#: Classes of a tile's block.
BLOCK = 1_024
#: Bits of an n-gram's number that choose its counter.
COUNTER_BITS = 18
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def ngram_numbers(text: str | None, n: int = NGRAM) -> np.ndarray:
    """Distinct 56-bit numbers of the n-grams; a shorter text is one n-gram, one without words has none."""
    words = hash_words((text or "").encode().translate(LOWER))
    n = max(1, min(n, len(words)))
    return np.unique((hash_runs(words, n) + np.uint64(n)) >> np.uint64(8))


def _counter(numbers: np.ndarray) -> np.ndarray:
    return (numbers >> np.uint64(56 - COUNTER_BITS)).astype(np.int64)


def ngram_set(text: str | None, n: int, levels: np.ndarray) -> np.ndarray:
    """Sorted distinct n-grams; the first byte of each is its level, so that rare ones come first."""
    numbers = ngram_numbers(text, n)
    return np.sort(levels[_counter(numbers)] << np.uint64(56) | numbers)


def frequency_levels(source: DataFrame, ngram: int) -> np.ndarray:
    """How common the n-grams of each counter are in all texts, in 256 steps of a logarithmic scale.

    N-grams share counters, so the table has a fixed size. Any table gives the same
    links; a good one leaves fewer pairs to compare.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for part in (p for b in batches for p in byte_slices(b)):
            found = np.concatenate([_counter(ngram_numbers(t, ngram)) for t in part.column("text").to_pylist()])
            counts += np.bincount(found, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "count"])

    level = F.least(F.lit(255), F.floor(8 * F.log2(F.sum("count").cast("double")))).cast("int")
    counted = materialize(source.select("text").mapInArrow(run, "counter long, count long").groupBy("counter").agg(level.alias("level")), "levels").toPandas()
    levels = np.zeros(1 << COUNTER_BITS, np.uint64)
    levels[counted["counter"].to_numpy(np.int64)] = counted["level"].to_numpy(np.uint64)
    return levels


def signature(grams: np.ndarray, size: int) -> np.ndarray:
    """Bytes of a bitmap in which each n-gram flips one of ``size`` bits.

    Two signatures differ in no more bits than the sets have elements that are not common.
    """
    places = (grams & np.uint64(size - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=size) & 1).astype(np.uint8), bitorder="little")


def _profiles(source: DataFrame, ngram: int, percent: int, levels: np.ndarray) -> DataFrame:
    """``key``, ``class`` (equal for equal sets), ``n``, signatures and ``prefix`` of each document's set.

    ``bits`` is a signature of fixed size. It tells little about a set with more
    elements than bits, which has a longer one, ``fine``, as well.
    """
    kind = source.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in byte_slices(b)):
            sets = [ngram_set(t, ngram, levels) for t in part.column("text").to_pylist()]
            prefixes = [s[: len(s) - -(-percent * len(s) // 100) + 1].view(np.int64) if len(s) else s.view(np.int64) for s in sets]
            numbers = [int(mix(s).sum()) & (1 << 64) - 1 for s in sets]
            bits = [signature(x, 64 * SIGNATURE).view(np.int64) for x in sets]
            fine = [signature(x, 1 << len(x).bit_length()).tobytes() if len(x) > 64 * SIGNATURE else None for x in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("key"),
                    pa.array(np.array(numbers, np.uint64).view(np.int64)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(bits, pa.list_(pa.int64())),
                    pa.array(fine, pa.binary()),
                    pa.array(prefixes, pa.list_(pa.int64())),
                ],
                names=["key", "class", "n", "bits", "fine", "prefix"],
            )

    return source.mapInArrow(run, f"key {kind}, class long, n long, bits array<long>, fine binary, prefix array<long>")


def _sets(source: DataFrame, classes: DataFrame, pairs: DataFrame, ngram: int, levels: np.ndarray) -> DataFrame:
    """``class`` and its whole set, ``grams``, for the classes in ``pairs``."""
    paired = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    # Stored, its size is known: Spark sends a short list to the texts and shuffles them only for a long one.
    wanted = materialize(classes.select("class", F.col("first").alias("key")).join(paired, "class", "left_semi"), "wanted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in byte_slices(b)):
            sets = pa.array([ngram_set(t, ngram, levels).tobytes() for t in part.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("class"), sets], names=["class", "grams"])

    return source.join(wanted, "key").select("class", "text").mapInArrow(run, "class long, grams binary")


def _may_link(percent: int) -> Column:
    """Whether sizes and signatures of a pair (``a_``, ``b_``) leave room for the wanted similarity."""
    flipped = [F.bit_count(F.col("a_bits")[i].bitwiseXOR(F.col("b_bits")[i])) for i in range(SIGNATURE)]
    differing = functools.reduce(operator.add, flipped)
    small, large = F.least("a_n", "b_n"), F.greatest("a_n", "b_n")
    return (100 * small >= percent * large) & ((100 + percent) * differing <= (100 - percent) * (F.col("a_n") + F.col("b_n")))


def _finer(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs that their longer signatures, where both have one, leave room for as well."""
    side = lambda name: classes.select(F.col("class").alias(name), F.col("n").alias(f"{name}_n"), F.col("fine").alias(f"{name}_fine"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b, n in zip(*(batch.column(c).to_pylist() for c in ("a_fine", "b_fine", "n")), strict=True):
                if a and b:
                    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
                    y = np.bitwise_xor.reduce(y.reshape(-1, len(x)))  # a longer bitmap folds onto the shorter
                    keep.append((100 + percent) * int(np.bitwise_count(x ^ y).sum()) <= (100 - percent) * n)
                else:
                    keep.append(True)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    return both.select("a", "b", "a_fine", "b_fine", (F.col("a_n") + F.col("b_n")).alias("n")).mapInArrow(run, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sorted sets overlap enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("a_grams"), batch.column("b_grams"), strict=True):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: sets.select(F.col("class").alias(name), F.col("grams").alias(f"{name}_grams"))
    whole = pairs.join(side("a"), "a").join(side("b"), "b")
    return materialize(whole.select("a", "b", "a_grams", "b_grams").mapInArrow(run, "a long, b long"), "links")


def components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``class`` and ``component``: the least ``first`` among the classes that links reach.

    Each round takes the least label among neighbours and then the label of that
    label's own class, so long chains close quickly.
    """
    both = materialize(links.union(links.select("b", "a")).distinct(), "links")
    ends = both.select(F.col("a").alias("class")).distinct()
    labels = materialize(nodes.select("class", "first", F.col("first").alias("component")).join(ends, "class", "left_semi"), "labels")
    while True:
        near = both.join(labels.select(F.col("class").alias("b"), "component"), "b").groupBy(F.col("a").alias("class")).agg(F.min("component").alias("near"))
        step = labels.join(near, "class").select("class", "first", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        jump = labels.select(F.col("first").alias("new"), F.col("component").alias("beyond"))
        step = step.join(jump, "new", "left").select("class", "first", "old", F.least("new", F.coalesce("beyond", "new")).alias("component"))
        step = materialize(step, "labels")
        labels = step.drop("old")
        if step.where("component < old").isEmpty():
            return labels.select("class", "component")


def _tile_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of classes that share an n-gram of their prefixes, whose signatures may link, of different components.

    ``members`` has a row for each n-gram and class; ``root`` is the component, ``rest``
    the number of n-grams from this one on. A pair that links passes at the first n-gram it shares. Most
    classes under an n-gram belong to one component and need not meet each other.
    Each stays in one block; the guests from other components are sent to all blocks
    of their own size band and its neighbours.
    """
    held = members.groupBy("gram", "root").count()
    groups = held.groupBy("gram").agg(F.sum("count").alias("count"), F.count("*").alias("roots"), F.max_by("root", F.struct("count", "root")).alias("main"))
    mixed = groups.where("roots > 1").select("gram", "main", F.ceil(F.col("count") / BLOCK).cast("long").alias("blocks"))
    band = F.floor(F.log(F.col("n").cast("double")) / math.log(100 / percent)).cast("long")
    placed = members.join(mixed, "gram").select("*", band.alias("band"), (F.col("root") != F.col("main")).alias("guest"))
    side = lambda name: [F.col("class").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("n", "bits", "root", "guest", "rest"))]
    staying = placed.select("gram", "band", F.pmod("class", "blocks").alias("block"), *side("b"))
    sent = placed.where("guest").select("gram", "blocks", F.explode(F.array(*(F.col("band") + i for i in (-1, 0, 1)))).alias("band"), *side("a"))
    sent = sent.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")).drop("blocks")
    apart = (F.col("a_root") != F.col("b_root")) & (~F.col("b_guest") | (F.col("a") < F.col("b")))
    enough = (100 + percent) * F.least("a_rest", "b_rest") >= percent * (F.col("a_n") + F.col("b_n"))
    return sent.join(staying, ["gram", "band", "block"]).where(apart & enough & _may_link(percent)).select("a", "b").distinct()


def link_documents(docs: DataFrame, key: str, text: str, ngram: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row.

    The component is the least key that links reach, the row's own included. A
    text of fewer words than an n-gram is one as a whole; a null text or one without words
    has none and is linked with nothing. Rows that repeat a key are kept.
    """
    source = keyed_text(docs, key, text)
    levels = frequency_levels(source, ngram)
    profiles = materialize(_profiles(source, ngram, percent, levels), "profiles")
    worded = profiles.where("n > 0")
    firsts = worded.groupBy("class").agg(F.min("key").alias("first"))
    grams = worded.select("key", "n", F.posexplode("prefix").alias("at", "gram")).withColumn("rest", F.col("n") - F.col("at")).drop("n", "at")
    common = grams.groupBy("gram").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least < most").select("gram")
    shared = materialize(grams.join(common, "gram", "left_semi").join(firsts.select(F.col("first").alias("key"), "class"), "key").select("gram", "class", "rest").distinct(), "grams")
    counts = shared.groupBy("gram").count()
    weights = shared.join(counts, "gram").groupBy("class").agg(F.sum("count").alias("weight"))
    classes = materialize(worded.join(firsts.withColumnRenamed("first", "key"), ["class", "key"]).select("class", F.col("key").alias("first"), "n", "bits", "fine").join(weights, "class"), "classes")

    met = shared.join(classes.select("class", "n", "weight"), "class")
    centre = met.groupBy("gram").agg(F.max(F.struct("weight", "class", "n")).alias("c"))
    stars = (
        met.join(centre, "gram")
        .where((F.col("class") != F.col("c.class")) & (100 * F.least("n", "c.n") >= percent * F.greatest("n", "c.n")))
        .select(F.col("class").alias("a"), F.col("c.class").alias("b"), F.col("c.weight").alias("weight"))
        .distinct()
    )
    side = lambda name: classes.select(F.col("class").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("n", "bits")))
    near = stars.join(side("a"), "a").join(side("b"), "b").where(_may_link(percent))
    spokes = materialize(_finer(near.groupBy("a").agg(F.max_by("b", F.struct("weight", "b")).alias("b")), classes, percent), "spokes")
    links = _linked(spokes, _sets(source, classes, spokes, ngram, levels), percent)
    roots = components(links, classes)
    described = shared.join(classes.select("class", "first", "n", "bits"), "class").join(roots, "class", "left").withColumn("root", F.coalesce("component", "first"))
    across = materialize(_finer(_tile_pairs(described, percent), classes, percent), "pairs")
    links = links.union(_linked(across, _sets(source, classes, across, ngram, levels), percent))
    found = components(links, classes)
    grouped = profiles.select("key", "class", "n").join(firsts.select("class", "first"), "class", "left").join(found, "class", "left")
    own = F.when(F.col("n") == 0, F.col("key")).otherwise(F.coalesce("component", "first"))
    return grouped.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), own.alias("component_id"))
