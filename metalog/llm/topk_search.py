"""Exact nearest vectors by inner product.

Vectors are sparse rows of whole numbers: term (component) and weight. Queries
and candidates are dealt into blocks of bounded size, and each pair of blocks is
one task's work. There, term after term, the weights of a query are scattered
over the candidates in that term's postings list into dense score arrays; a
partition selection keeps the best of the block, and a merge keeps the best of
all blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block; a score array holds one number for each pair of a group of queries and a block.
QUERY_BLOCK = 2_048
CANDIDATE_BLOCK = 16_384
QUERIES_AT_ONCE = 16
#: Below this, sums of products are exact in double precision, which is faster.
EXACT = 2.0**53


def quantized(vectors: DataFrame, key: str, vector: str, scale: float = 64.0) -> DataFrame:
    """``id`` and ``weights``: floor(scale * x) of each component; rows with a null or non-finite one are left out."""
    x = F.col(vector).cast("array<double>")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return vectors.where(F.col(vector).isNotNull() & F.forall(x, finite)).select(
        F.col(key).alias("id"), F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("weights")
    )


def _dense(weights: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; missing terms weigh nothing."""
    out = np.zeros((len(weights), width), np.int64)
    for i, w in enumerate(weights):
        out[i, : len(w)] = w
    return out


def best_of_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best ids of one block for each query, ties to the smaller id, never the query's own.

    Where an id has several vectors, the best pair of vectors counts.
    """
    rows = rows.sort_values("id", ignore_index=True)
    width = max(map(len, [*queries.weights, *rows.weights]), default=0)
    q, terms = _dense(queries.weights, width), np.ascontiguousarray(_dense(rows.weights, width).T)
    query_ids = queries.id.to_numpy()
    ids, first = np.unique(rows.id.to_numpy(), return_index=True)
    bound = float(np.abs(q).max(initial=0)) * float(np.abs(terms).max(initial=0)) * max(width, 1)
    kind = np.float64 if bound < EXACT else np.int64
    q, terms = q.astype(kind), terms.astype(kind)
    postings = [np.flatnonzero(t) for t in terms]
    found = []
    for at in range(0, len(q), QUERIES_AT_ONCE):
        group = q[at : at + QUERIES_AT_ONCE]
        scores = np.zeros((len(group), len(rows)), kind)
        for term, places in enumerate(postings):
            users = np.flatnonzero(group[:, term])
            if len(places) * 2 > len(rows):  # a full postings list is added as it lies
                for i in users:
                    scores[i] += group[i, term] * terms[term]
            elif len(places):
                for i in users:
                    scores[i, places] += group[i, term] * terms[term, places]
        if len(ids) < len(rows):
            scores = np.maximum.reduceat(scores, first, axis=1)
        for i, line in enumerate(scores):
            others = ids != query_ids[at + i]
            line, names = line[others], ids[others]
            take = min(k, len(line))
            if not take:
                continue
            least = np.partition(line, len(line) - take)[len(line) - take]
            over = np.flatnonzero(line > least)
            even = np.flatnonzero(line == least)[: take - len(over)]  # rows lie by id, so ties go to the smaller
            best = np.concatenate([over, even])
            found.append((np.full(len(best), query_ids[at + i]), names[best], line[best].astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    out = pd.DataFrame(dict(zip(["query_id", "id", "score"], columns, strict=True)))
    return out.groupby(["query_id", "id"], as_index=False).score.max()


def search(queries: DataFrame, rows: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of the ``k`` highest inner products of each query.

    Both inputs come from :func:`quantized`; ids are whole numbers. A row is no
    candidate for the query of the same id. Ties go to the smaller id, empty
    inputs give no rows. An id that stands in an input more than once is one query
    and one candidate; its score is the highest that any of its vectors reaches.
    """
    blocks = lambda df, size: max(1, -(-df.count() // size))
    n_queries, n_rows = blocks(queries, QUERY_BLOCK), blocks(rows, CANDIDATE_BLOCK)
    dealt = lambda df, own, n_own, other, n_other: df.withColumns(
        {own: F.pmod(F.xxhash64("id"), F.lit(n_own)), other: F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))}
    )
    left = dealt(queries, "q", n_queries, "r", n_rows).groupBy(F.col("q").cast("long"), F.col("r").cast("long"))
    right = dealt(rows, "r", n_rows, "q", n_queries).groupBy(F.col("q").cast("long"), F.col("r").cast("long"))

    def best(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "id", "score")})
        return best_of_block(a, b, k)

    found = left.cogroup(right).applyInPandas(best, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
