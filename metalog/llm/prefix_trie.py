"""The prefix trie of conversations: which openings they share, and what a cache of them saves.

Turns are numbered and their prefixes hashed in stretches, so that a very long
conversation is spread over many tasks. Prefixes with the same hash are one node.
Nodes in a row that have the same members form an edge, so what only one conversation
holds is one edge however long it is, and a path of edges is short.

Sums over subtrees need no tree. Where the paths are sorted, the members of a prefix
are neighbours. A sparse table over the lengths of the prefixes that neighbours share
answers range minima; with it every prefix finds its own left and right end by binary
search, and differences of running sums give its totals. This is done block by
block, and a prefix that goes on in the next block gets its totals added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metalog.sinks.runs import materialize

#: Turns of a stretch.
STRETCH = 512
#: Conversation ids whose decimals are joined in one piece.
ID_RANGE = 4_096
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["a", "b"]
EDGE = ["conv_id", "n_convs"]


def _running(rows: DataFrame, stretch: Column, order: list[Column], **totals: tuple) -> DataFrame:
    """``rows`` with running totals within each conversation: by name, a function that sums up, its input, and how two results are combined.

    Each stretch of a conversation is summed up by itself; what the stretches before
    it hold is then added.
    """
    cut = rows.withColumn("stretch", stretch)
    inside = Window.partitionBy("conv_id", "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = cut.groupBy("conv_id", "stretch").agg(*(f(x).alias(f"_{name}") for name, (f, x, _) in totals.items()))
    sums = sums.select("conv_id", "stretch", *(F.coalesce(f(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name, (f, _, _) in totals.items()))
    here = cut.select("*", *(f(x).over(inside).alias(name) for name, (f, x, _) in totals.items()))
    joined = here.join(sums, ["conv_id", "stretch"])
    return joined.select(*rows.columns, *(both(F.col(name), F.col(f"_{name}")).alias(name) for name, (_, _, both) in totals.items()))


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``rank`` (from 1), a digest (``x``, ``y``) of role and text, and ``words`` of each turn.

    Order is by ``turn``, null first; turns with the same number stand in the order of their
    digests. A null role or text is empty. Other columns are not read.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.select(
        "conv_id",
        "turn",
        F.xxhash64(F.lit(1), role, text).alias("x"),
        F.xxhash64(F.lit(2), role, text).alias("y"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    turns = materialize(turns, "turns")
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62)))
    order = [F.col("turn").asc_nulls_first(), F.col("x"), F.col("y")]
    return _running(turns, stretch, order, rank=(F.sum, F.lit(1), Column.__add__)).drop("turn")


def share_openings(turns: DataFrame, every: int = 20) -> DataFrame:
    """Turns of :func:`number_turns` with openings taken over from another conversation, as a template leaves them.

    Up to three first turns of a conversation, how many its id decides, are replaced by those of the
    last one before it, or itself, whose id is a multiple of ``every``. The result
    has ``rank`` 0, without words, for each conversation, so that none is lost.
    """
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4
    convs = turns.where("rank = 1").select("conv_id", taken.alias("taken"), (F.col("conv_id") - F.col("conv_id") % every).alias("head"))
    heads = turns.where((F.col("rank") <= 3) & (F.col("conv_id") % every == 0)).withColumnRenamed("conv_id", "head")
    given = convs.join(heads, "head").where("rank <= taken").select("conv_id", "rank", "x", "y", "words")
    found = given.groupBy("conv_id").agg(F.max("rank").alias("found"))
    own = turns.where(F.col("rank") > taken).join(found, "conv_id", "left")
    own = own.select("conv_id", (F.col("rank") - taken + F.coalesce("found", F.lit(0))).alias("rank"), "x", "y", "words")
    zero = F.lit(0).cast("long")
    return own.union(given).union(convs.select("conv_id", zero, zero, zero, zero))


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for each conversation and depth: the hash of its turns so far (``a``, ``b``), their words, and those of the last one."""
    placed = turns.select("conv_id", F.col("rank").alias("depth"), "words", *(F.when(F.col("rank") > 0, F.xxhash64("rank", c)).otherwise(0).alias(f"{c}_") for c in ("x", "y")))
    xor = lambda c: (F.bit_xor, F.col(c), Column.bitwiseXOR)
    summed = _running(placed, F.floor(F.col("depth") / STRETCH), [F.col("depth")], a=xor("x_"), b=xor("y_"), total=(F.sum, F.col("words"), Column.__add__))
    above = [F.col(c).bitwiseXOR(F.col(d)).alias(f"{c}_above") for c, d in (("a", "x_"), ("b", "y_"))]
    return summed.select("conv_id", "depth", "a", "b", *above, "total", "words")


def _extents(shared: np.ndarray, rows: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row of the prefix of ``levels`` edges at each of ``rows``.

    ``shared[i]`` is the number of edges that row i shares with the one before it. Each
    prefix searches both ends by itself, in steps that halve.
    """
    table = [shared]
    while 2 << (len(table) - 1) <= len(shared):
        half = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    first, last = rows.copy(), rows.copy()
    for k in reversed(range(len(table))):
        step, least = 1 << k, table[k]
        at = np.clip(first - step + 1, 0, len(least) - 1)
        first -= np.where((first - step >= 0) & (least[at] >= levels), step, 0)
        at = np.clip(last + 1, 0, len(least) - 1)
        last += np.where((last + step < len(shared)) & (least[at] >= levels), step, 0)
    return first, last


def subtree_totals(paths: DataFrame) -> DataFrame:
    """Leaves and costs below each edge: ``conv_id``, ``n_convs`` (the edge), ``n_leaves``, ``cost``.

    ``paths`` has ``path``, the edges from the root as structs that begin with ``depth``, ``conv_id`` and
    ``n_convs``, and the path's own ``leaf`` and ``cost``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path = batch.column("path")
            ends = np.asarray(path.offsets)[1:] - path.offsets[0].as_py()
            sizes = np.diff(ends, prepend=0)
            edges = np.stack([np.asarray(path.flatten().field(c)) for c in ("conv_id", "n_convs")])
            row, level = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(edges[0])) - np.repeat(ends - sizes, sizes)
            # An edge is shared with the row before if the same one stands at its level there; below one that differs all do.
            before = np.maximum(row - 1, 0)
            there = (ends - sizes)[before] + level
            same = (row > 0) & (level < sizes[before]) & (edges[:, np.minimum(there, len(edges[0]) - 1)] == edges).all(axis=0)
            shared = np.bincount(row[same], minlength=len(sizes))
            new = np.flatnonzero(level >= shared[row])
            first, last = _extents(shared, row[new], level[new] + 1)
            sums = [np.concatenate([[0], np.cumsum(np.asarray(batch.column(c)))]) for c in ("leaf", "cost")]
            columns = [*edges[:, new], *(s[last + 1] - s[first] for s in sums)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["conv_id", "n_convs", "leaf", "cost"])

    ordered = paths.repartitionByRange("path", "first").sortWithinPartitions("path", "first")
    parts = ordered.select("path", "leaf", "cost").mapInArrow(run, "conv_id long, n_convs long, leaf long, cost long")
    return parts.groupBy(*EDGE).agg(F.sum("leaf").alias("n_leaves"), F.sum("cost").alias("cost"))


def _id_digests(ends: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``ends_sha256``: the digest of the ids of the conversations that end at a node.

    Ids are joined in ranges first, so that a node where very many end is a short
    list, which is digested piece by piece.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                else:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = (a, b), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, d, strict=True)) for d in done], schema=schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, digest.hexdigest()), strict=True))], schema=schema)

    names = ["a", "b", "ends_sha256"]
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    ranges = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids").mapInArrow(run, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each distinct opening of the conversations, the empty one included.

    ``turns`` is a result of :func:`share_openings`, or has its columns. Columns:
    ``conv_id`` (the least member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (words that need not be read again if
    each opening in the subtree is kept after its first use) and ``ends_sha256``. Without turns there are no rows.
    """
    prefixes = materialize(_prefixes(turns), "prefixes")
    single = [F.max(c).alias(c) for c in ("depth", "a_above", "b_above", "total", "words")]
    nodes = materialize(prefixes.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *single), "nodes")
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", *NODE)).alias("end")).select("conv_id", "end.a", "end.b")
    ends = materialize(ends, "ends")

    top = F.min(F.struct("depth", (F.col("total") - F.col("words")).alias("words_above"), *NODE, "a_above", "b_above"))
    edges = nodes.groupBy(*EDGE).agg(top.alias("top"), F.max("depth").alias("bottom"), F.max("total").alias("total"))
    edges = edges.select(*EDGE, "bottom", F.col("top.depth").alias("top"), "top.words_above", "top.a", "top.b", "top.a_above", "top.b_above", "total")
    edges = materialize(edges.withColumn("cost", (F.col("n_convs") - 1) * (F.col("total") - F.col("words_above"))), "edges")
    upper = nodes.select(F.col("a").alias("a_above"), F.col("b").alias("b_above"), F.col("conv_id").alias("parent_conv_id"), F.col("n_convs").alias("parent_n"))
    links = edges.where("top > 0").join(upper, ["a_above", "b_above"]).select(*EDGE, "parent_conv_id", "parent_n")
    children = links.groupBy(F.col("parent_conv_id").alias("conv_id"), F.col("parent_n").alias("n_convs")).agg(F.count(F.lit(1)).alias("children"))

    kinds = ends.groupBy(*NODE).agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    kinds = kinds.join(nodes.select(*NODE, "n_convs"), NODE).select("first", (F.col("copies") == F.col("n_convs")).cast("long").alias("leaf"))
    shared = edges.where("n_convs > 1 OR top = 0").select(*NODE, F.struct(F.col("top").alias("depth"), *EDGE, "cost").alias("edge"))
    steps = prefixes.join(kinds, F.col("conv_id") == F.col("first")).select(*NODE, "first", "leaf").join(shared, NODE)
    paths = steps.groupBy("first", "leaf").agg(F.sort_array(F.collect_list("edge")).alias("path"))
    own = F.aggregate(F.filter("path", lambda e: e["conv_id"] == F.col("first")), F.lit(0).cast("long"), lambda n, e: n + e["cost"])
    below = subtree_totals(paths.withColumn("cost", own))
    # Edges of one least member lie on one path; those above an edge are not below it.
    above = F.coalesce(F.sum("cost").over(Window.partitionBy("conv_id").orderBy("top").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    higher = edges.where("n_convs > 1").select(*EDGE, above.alias("above"))

    whole = edges.select(*EDGE, "top", "bottom", "words_above").join(links, EDGE, "left").join(children, EDGE, "left")
    whole = whole.join(below, EDGE, "left").join(higher, EDGE, "left")
    found = nodes.join(whole, EDGE).join(_id_digests(ends), NODE, "left")
    inside = (F.col("n_convs") - 1) * (F.col("total") - F.col("words") - F.col("words_above"))
    return found.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(F.col("depth") < F.col("bottom"), 1).otherwise(F.coalesce("children", F.lit(0))).cast("long").alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.when(F.col("n_convs") > 1, F.col("cost") - F.col("above") - inside).otherwise(0).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
