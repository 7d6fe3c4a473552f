"""Phrases whose words stand together more often than chance, by language.

Counting follows the stripes pattern. Each prefix of a phrase has a stripe: the words
that follow it, each with a count. Tasks build the stripes of the texts they read,
and stripes of one prefix are merged word by word, so that the stripe of a very
common prefix is spread over many tasks. Merged stripes give all that is needed: the
extensions of a prefix, its own count as the sum of its stripe, and the most common
extension, which decides whether the prefix is only ever part of a longer phrase.

Stripes of single words come first. A longer phrase can be frequent only if the
shorter ones in it are, so longer stripes hold such phrases alone: those of three words
follow from the frequent pairs, and those of four and five from the frequent ones of three.
The frequent ones are known by a bitmap of fixed size: a phrase that it takes for a
frequent one by mistake costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metalog.sinks.runs import materialize

from .columns import byte_slices
from .word_hashes import hash_runs, hash_words, mix

LONGEST = 5
MIN_COUNT = 100
#: Phrases listed for each language.
LISTED = 2_000
#: Binary logarithm of the number of bits that tell frequent phrases.
BITMAP = 26
#: Text bytes whose words are counted at once.
SLICE_BYTES = 2 << 20
#: Parts in which the phrases of a language are ranked before the best of all parts are.
RANK_PARTS = 64
NO_LANGUAGE = "und"
#: A-Z in lower case; what ends a piece becomes a line feed.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
WORDS = [f"w{i + 1}" for i in range(LONGEST)]


class _Batch:
    """Words of joined texts of one language: their numbers, never 0, and whether the next word stands in the same piece."""

    def __init__(self, texts: list[str]):
        self.raw = "\n".join(texts).encode().translate(FOLD)
        codes = np.frombuffer(self.raw, np.uint8)
        edges = np.flatnonzero(np.diff((codes == 32) | (codes == 9) | (codes == 10), prepend=True, append=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.words = hash_words(self.raw) | np.uint64(1)
        piece = np.searchsorted(np.flatnonzero(codes == 10), self.starts)
        self.joined = np.append(piece[1:] == piece[:-1], False)[: len(piece)]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Batch]]:
    for part in (p for b in batches for p in byte_slices(b, limit=SLICE_BYTES)):
        texts: dict[str, list[str]] = {}
        for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), strict=True):
            texts.setdefault(lang, []).append(text)
        for lang, found in texts.items():
            yield lang, _Batch(found)


def _word_stripes(source: DataFrame) -> DataFrame:
    """``lang``, ``w1``, ``w2`` and ``count``: how often a word follows another.

    Rare followers of a word and the ends of pieces are summed up under the follower 0, so that
    the counts of a word's stripe still add up to its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in _by_language(batches):
            follower = np.where(batch.joined, np.append(batch.words[1:], np.uint64(0))[: len(batch.words)], np.uint64(0))
            _, at, count = np.unique(mix(batch.words * np.uint64(3) + follower), return_index=True, return_counts=True)
            columns = [pa.array([lang] * len(at), pa.string()), *(pa.array(x[at].view(np.int64)) for x in (batch.words, follower)), pa.array(count)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "w1", "w2", "count"])

    merged = source.mapInArrow(run, "lang string, w1 long, w2 long, count long").groupBy("lang", "w1", "w2").agg(F.sum("count").alias("count"))
    frequent = F.when(F.col("count") >= MIN_COUNT, F.col("w2")).otherwise(0)
    return materialize(merged.groupBy("lang", "w1", frequent.alias("w2")).agg(F.sum("count").alias("count")), "word-stripes")


def _bitmap(phrases: DataFrame, length: int, size: int) -> np.ndarray:
    """Bitmap with 2**``size`` bits of the phrases whose words stand in ``w1`` and on; their number does not matter."""
    columns = WORDS[:length]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.stack([np.asarray(batch.column(c)).view(np.uint64) for c in columns], axis=1)
            places = hash_runs(words.ravel(), length)[::length] >> np.uint64(64 - size)
            found = [(places >> np.uint64(6)).view(np.int64), (np.uint64(1) << (places & np.uint64(63))).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["at", "bit"])

    found = phrases.select(*columns).mapInArrow(run, "at long, bit long").groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()
    bitmap = np.zeros(1 << (size - 6), np.uint64)
    bitmap[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def _long_stripes(source: DataFrame, known: np.ndarray, length: int, lengths: list[int], spell: bool = False) -> DataFrame:
    """Counts of the frequent phrases of ``lengths`` words, given the bitmap of those of ``length``.

    With ``spell`` there is also a row with count 0 and its spelling for each word of the known ones.
    """
    names = ["lang", *WORDS, "word", "count"]
    size = np.uint64(64 - (len(known).bit_length() + 5))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in _by_language(batches):
            words = batch.words
            if len(words) < length:
                continue
            places = hash_runs(words, length) >> size
            whole = (known[(places >> np.uint64(6)).astype(np.int64)] >> (places & np.uint64(63))) & np.uint64(1) > 0
            for i in range(length - 1):
                whole &= batch.joined[i : i + len(whole)]
            rows = []
            if spell:
                used = np.flatnonzero(np.append(whole, False) | np.append(False, whole))
                used = used[np.unique(words[used], return_index=True)[1]]
                spelled = [batch.raw[i:j].decode() for i, j in zip(batch.starts[used], batch.ends[used], strict=True)]
                rows.append((used, 1, spelled, np.zeros(len(used), np.int64)))
            for n in lengths:
                at = np.flatnonzero(np.logical_and.reduce([whole[i : len(whole) - n + length + i] for i in range(n - length + 1)])) if len(words) >= n else []
                if len(at):
                    _, first, count = np.unique(hash_runs(words, n)[at], return_index=True, return_counts=True)
                    rows.append((at[first], n, [None] * len(first), count))
            for at, n, word, count in rows:
                members = [words[at + i].view(np.int64) if i < n else np.zeros(len(at), np.int64) for i in range(LONGEST)]
                columns = [pa.array([lang] * len(at), pa.string()), *map(pa.array, members), pa.array(word, pa.string()), pa.array(count)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = ", ".join(["lang string", *(f"{w} long" for w in WORDS), "word string", "count long"])
    merged = source.mapInArrow(run, schema).groupBy(*names[:-1]).agg(F.sum("count").alias("count"))
    return materialize(merged.where((F.col("count") >= MIN_COUNT) | F.col("word").isNotNull()), "long-stripes")


def _spelled(phrases: DataFrame, spellings: DataFrame) -> DataFrame:
    """``phrases`` with ``phrase``, their words joined by spaces."""
    apart = phrases.select("lang", "words", F.posexplode("words").alias("at", "w1")).join(spellings, ["lang", "w1"])
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ")
    return phrases.join(apart.groupBy("lang", "words").agg(text.alias("phrase")), ["lang", "words"])


def _best(phrases: DataFrame, listed: int) -> DataFrame:
    """The first ``listed`` phrases of each language with their ``rank``; most drop out in parts of a language."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rank = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long")
    parts = phrases.withColumn("part", F.pmod(F.xxhash64("words"), F.lit(RANK_PARTS)))
    return parts.withColumn("rank", rank("lang", "part")).where(F.col("rank") <= listed).withColumn("rank", rank("lang")).where(F.col("rank") <= listed)


def collocations(docs: DataFrame, text: str, lang: str, listed: int = LISTED, bits: int = BITMAP) -> DataFrame:
    """The phrases of two to five words that are most typical of each language, best first.

    Words stand between spaces and tabs; line ends and ``.,;:!?`` end a piece, and no
    phrase goes beyond one. Columns: ``lang``, ``rank``, ``phrase``, ``a`` (its count, at least
    MIN_COUNT), ``l`` and ``r`` (counts of the two parts at its weakest cut), ``n`` (words of
    the language) and ``score``, 1000 a n / (l r) rounded down. A phrase that always stands within the same
    longer one is left out. A null text is empty, a null language ``und``;
    repeated rows count each. Other columns are not read. Equal scores go to the more
    frequent phrase, then by spelling.
    """
    texts = F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")
    source = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), texts)
    stripes = _word_stripes(source)
    pairs = stripes.where("w2 != 0")
    triples = _long_stripes(source, _bitmap(pairs, 2, bits), 2, [3], spell=True)
    longer = triples.union(_long_stripes(source, _bitmap(triples.where("word IS NULL"), 3, bits), 3, [4, 5]))
    singles = stripes.groupBy("lang", F.array("w1").alias("words")).agg(F.sum("count").alias("f"))
    totals = singles.groupBy("lang").agg(F.sum("f").alias("n"))
    many = longer.where("word IS NULL").select("lang", F.array_remove(F.array(*WORDS), 0).alias("words"), F.col("count").alias("f"))
    counts = singles.where(F.col("f") >= MIN_COUNT).union(pairs.select("lang", F.array("w1", "w2"), "count")).union(many)
    counts = materialize(counts, "phrases")

    size = F.size("words")
    inner = F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1))
    extended = counts.where(size > 2).select("lang", F.explode(inner).alias("words"), "f").groupBy("lang", "words").agg(F.max("f").alias("longest"))
    # No phrase is more frequent than a part of it, so an equal count means that the part never stands without it.
    own = counts.where(size > 1).join(extended, ["lang", "words"], "left").where("longest IS NULL OR longest < f")
    cuts = own.select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size).alias("right"))
    part = lambda words, count: counts.select("lang", F.col("words").alias(words), F.col("f").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = {c: f"CAST({c} AS DECIMAL(19, 0))" for c in "alrn"}
    score = F.expr(f"({exact['a']} * {exact['n']} * 1000) DIV ({exact['l']} * {exact['r']})")
    scored = cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    spellings = longer.where("word IS NOT NULL").select("lang", "w1", "word")
    named = _spelled(materialize(scored.select("lang", "words", "a", "n", "cut.l", "cut.r", "cut.score"), "scored"), spellings)
    return _best(named, listed).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
