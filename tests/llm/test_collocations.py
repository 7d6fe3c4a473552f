"""Typical phrases against counts made phrase by phrase. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from metalog.llm import collocations

SCHEMA = "id long, lang string, text string, words int, score double, w1 string"


def _brute_force(rows: list[tuple], least: int, listed: int) -> list[tuple]:
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    counts: dict[str, Counter] = {}
    for _, lang, text, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            found = counts.setdefault("und" if lang is None else lang, Counter())
            found.update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        often = {p: c for p, c in f.items() if c >= least}
        inside = {(p[i:j], c) for p, c in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        longest: dict[tuple, int] = {}
        for part, c in inside:
            longest[part] = max(c, longest.get(part, 0))
        best = []
        for p, a in often.items():
            if len(p) > 1 and 100 * longest.get(p, 0) < 100 * a:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(best)[:listed])]
    return sorted(out)


def _rows() -> list[tuple]:
    rng = random.Random(2)
    vocabulary = ["the", "The", "of", "a", "café", "Élan", "x y", "中文", "new", "york", "city", "hall", *"bcdefgh"]
    phrases = ["new york city hall today", "New York", "a a a a", "of the", "one two three four five six"]
    texts = []
    for _ in range(300):
        words = [rng.choice(phrases) if rng.random() < 0.2 else rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        texts.append("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", ", "\r\n"]) for w in words))
    rows = [(i, rng.choice(["en", "en", "fr", None, ""]), t, 1, 1.0, "x") for i, t in enumerate(texts)]
    odd = [(900, "en", None, 1, 1.0, "x"), (901, "de", "", 1, 1.0, "x"), (902, "en", "new york " * 30_000, 1, 1.0, "x"), (903, "nl", "word", 1, 1.0, "x")]
    return [*rows, *rows[:40], *odd]


def test_phrases_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(collocations, "MIN_COUNT", 12)
    rows = _rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for listed in (25, 2000):
        found = collocations.collocations(table, "text", "lang", listed)
        assert sorted(map(tuple, found.collect())) == _brute_force(rows, 12, listed)


def test_phrases_taken_for_frequent_ones_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(collocations, "MIN_COUNT", 12)
    rows = _rows()
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA), "text", "lang", bits=7)
    assert sorted(map(tuple, found.collect())) == _brute_force(rows, 12, 2000)


def test_no_texts_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA), "text", "lang").collect() == []
