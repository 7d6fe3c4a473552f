"""Toxicity scores from a linear model over hashed words, word pairs and skipped pairs.

The model is a logistic regression trained by FTRL-proximal: every weight has its
own learning rate, and L1 keeps the weights of rare or useless features at zero.
What is left is a short list of weights, bounded by the size of the hash space,
that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .word_hashes import hash_runs, hash_words

#: Bits of the hash space.
BITS = 20
#: Labelled rows to train on, about; from more, a part chosen by hash is taken.
TRAINING_ROWS = 12_000
THRESHOLD = 0.3
#: Everything in ASCII but letters and digits separates words.
SEPARATORS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class Model:
    """The weights that are not zero, by place in the hash space, and the bias."""

    places: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        out = np.zeros(1 << BITS)
        out[self.places] = self.weights
        return out


def features(text: str | None) -> np.ndarray:
    """Places of the distinct words, neighbouring pairs and pairs around one word."""
    words = hash_words((text or "").lower().encode().translate(SEPARATORS))
    pairs = hash_runs(words, 2)
    skipped = words[:-2] * np.uint64(3) + words[2:] * np.uint64(5)
    found = np.concatenate([words, pairs, skipped]) >> np.uint64(64 - BITS)
    return np.unique(found).astype(np.int64)


def fit(texts: list[np.ndarray], labels: list[int], alpha: float = 0.5, beta: float = 1.0, l1: float = 3.0, l2: float = 1.0, passes: int = 2) -> Model:
    """FTRL-proximal over the rows in the order given, ``passes`` times."""
    size = (1 << BITS) + 1  # the last place is the bias, which L1 leaves alone
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray) -> np.ndarray:
        shrink = np.where(at == size - 1, 0.0, l1)
        pull = np.sign(z[at]) * shrink - z[at]
        return np.where(np.abs(z[at]) <= shrink, 0.0, pull / ((beta + np.sqrt(n[at])) / alpha + l2))

    rows = [np.append(t, size - 1) for t in texts]
    for _ in range(passes):
        for at, label in zip(rows, labels, strict=True):
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - rate * w
            n[at] += gradient**2
    every = weights(np.arange(size))
    places = np.flatnonzero(every[:-1])
    return Model(places, every[places], float(every[-1]))


def train(labelled: DataFrame, **settings) -> Model:
    """Fit on ``text`` and ``label`` of a table that :func:`training_rows` has bounded.

    One task trains; only the weights come back. Without rows every score is 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted(row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("key", "text", "label")), strict=True))
        model = fit([features(t) for _, t, _ in found], [y for _, _, y in found], **settings)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*model.places, -1], pa.int64()), pa.array([*model.weights, model.bias], pa.float64())], names=["place", "weight"]
        )

    weights = labelled.repartition(1).mapInArrow(run, "place long, weight double").toPandas()
    named = weights[weights.place >= 0]
    bias = weights[weights.place < 0].weight
    return Model(named.place.to_numpy(np.int64), named.weight.to_numpy(float), float(bias.iloc[0]) if len(bias) else 0.0)


def training_rows(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` labelled documents, chosen by a hash of their key, as ``key``, ``text`` and ``label``.

    ``key`` becomes the hash, which is also the training order. The chosen labels
    are few by construction, so they are sent to all tasks and texts do not move.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("id"), F.col(label).cast("long").alias("label"))
    order = F.xxhash64("id", F.lit(7))
    last = (rows << 64) // max(rows, known.count()) - (1 << 63) - 1  # hashes up to this one are that share of all
    chosen = known.where(order <= last).groupBy("id").agg(F.max("label").alias("label"))
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select(order.alias("key"), "text", "label")


def score(text: Column, model: Model) -> Column:
    """Probability that a text is toxic; a null or empty one gets what the bias says."""
    table: list[np.ndarray] = []

    @F.pandas_udf("double")
    def toxic(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if not table:
            table.append(model.table())
        for texts in batches:
            sums = np.array([table[0][features(t)].sum() + model.bias for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return toxic(text)


def held_out(key: Column | str) -> Column:
    """True for the quarter of the documents that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def fit_on_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """A model from the labelled documents that are not held out."""
    return train(training_rows(docs, labels.where(~held_out(key)), key, text, label))


def score_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """``key``, ``held_out``, ``score`` and ``predicted`` of every row.

    Repeated rows are scored each, and each is learned from if its id is. A null text
    counts as empty.
    """
    model = fit_on_labels(docs, labels, key, text, label)
    scored = docs.select(F.col(key), held_out(key).alias("held_out"), score(F.col(text).cast("string"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The rows below the threshold, with the columns they came with."""
    return docs.withColumn("_toxicity_of_text", score(F.col(text).cast("string"), model)).where(F.col("_toxicity_of_text") < THRESHOLD).drop("_toxicity_of_text")
