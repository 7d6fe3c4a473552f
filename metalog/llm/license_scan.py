"""Licence scan: ordered signature rules over the words of each document.

``license_rules.txt`` lists the signatures. Each starts with two literal words,
its keyword. A document without any word that signatures need is passed over; in the
others, only places where a keyword stands are held against the regexes of that
keyword.
A detection inside a longer one is dropped, and of two over the same words the
more telling rule stays. Everything happens within the row, so nothing is
shuffled and one document's text never meets another's.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases whose every place is reported, inside longer detections too.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Regexes of words with two spellings, and the words they stand for.
SPELLINGS = {
    "licen[sc]ed?": ["license", "licence", "licensed", "licenced"],
    "unlicen[sc]e": ["unlicense", "unlicence"],
    "licen[sc]e": ["license", "licence"],
}
#: Words too common to tell a text with a signature from others.
EVERYDAY = frozenset("for good itself later only otherwise provided public released shall software terms used version".split())
#: How sure a detection of each section is.
CERTAINTY = {"notice": 1.0, "named version": 0.95, "short id": 0.8, "name": 0.9, "weak sign": 0.4}
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words of the longest signature.
REACH = 32
#: Everything but word characters, once A-Z is lower case.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read_rules() -> list[tuple[str, str, int, float]]:
    """Label, regex, rank (less is more telling) and certainty of each signature."""
    rules: list[tuple[str, str, int, float]] = []
    sections: list[str] = []
    for line in (Path(__file__).parent / "license_rules.txt").read_text(encoding="utf-8").splitlines():
        if line.startswith("["):
            sections.append(line.strip("[]"))
        elif line and not line.startswith("#"):
            label, regex = line.split(": ", 1)
            rules.append((label, regex, len(sections), CERTAINTY[sections[-1]]))
    return rules


def _keyword(regex: str) -> list[str]:
    """The literal words that a signature can start with."""
    first, second, *rest = regex.split(" ")
    found = [f"{first} {w}" for w in SPELLINGS.get(second, [second])]
    if not all(re.fullmatch("[a-z0-9]+ [a-z0-9]+", k) for k in found) or (rest and rest[0][:1] in "?*{"):
        raise ValueError(f"a signature must start with two literal words: {regex}")
    return found


def _needed(regex: str) -> list[str]:
    """Words of which every text with the signature has one."""
    # A group may be left out, and a word before an optional space may be joined to the next.
    words = re.sub(r"\([^()]*\)", "()", regex).replace(" ?", "?").split(" ")
    for form, spelled in SPELLINGS.items():
        if form in words:
            return spelled
    return [max((w for w in words if re.fullmatch("[a-z0-9]+", w)), key=lambda w: (w not in EVERYDAY, len(w)))]


def _rule_map() -> Column:
    """The signatures by keyword, as one constant."""
    by_keyword: dict[str, list[dict]] = {}
    for label, regex, rank, certainty in read_rules():
        for keyword in _keyword(regex):
            by_keyword.setdefault(keyword, []).append({"label": label, "regex": f"^{regex}(?= |$)", "rank": rank, "certainty": certainty})
    return F.from_json(F.lit(json.dumps(by_keyword)), "map<string, array<struct<label: string, regex: string, rank: int, certainty: double>>>")


def scan_licenses(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Licence detections of every row.

    Columns: ``key``; ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how
    often the base phrases stand in the text, and where first and last (words from
    0, null if none); ``base_labels`` and ``labels``: comma-joined; ``score``: the
    certainty of the surest detection; ``detections``: start, words and label of
    each one kept. A null or empty text has no words and no detection.
    """
    none = F.array().cast("array<string>")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    every = rows.select("key", F.array_remove(F.split(F.translate("text", CAPITALS, CAPITALS.lower()), GAPS), "").alias("words"))
    needed = F.array(*map(F.lit, sorted({w for _, regex, _, _ in read_rules() for w in _needed(regex)})))
    split = every.select(
        "key",
        F.size("words").cast("long").alias("n_words"),
        F.when(F.arrays_overlap("words", needed), F.col("words")).otherwise(none).alias("words"),
    )
    rules = _rule_map()
    keywords = F.map_keys(rules)
    pairs = F.transform("words", lambda w, i: F.concat(w, F.lit(" "), F.coalesce(F.get("words", i + 1), F.lit(""))))
    places = split.select(
        "key",
        "n_words",
        "words",
        F.filter(F.transform(pairs, lambda w, i: F.when(F.array_contains(keywords, w), i)), lambda i: i.isNotNull()).alias("places"),
    )
    phrase = lambda i, n: F.array_join(F.slice("words", i + 1, n), " ")
    base = F.transform(
        "places",
        lambda i: F.struct(
            i.cast("long").alias("start"),
            F.coalesce(*(F.when(phrase(i, len(p.split())) == p, F.lit(label)) for p, label in BASE_PHRASES.items())).alias("label"),
        ),
    )
    matches = F.flatten(
        F.transform(
            "places",
            lambda i: F.transform(
                F.element_at(rules, phrase(i, 2)),
                lambda r: F.struct(
                    i.cast("long").alias("start"),
                    (-F.size(F.split(F.regexp_substr(phrase(i, REACH), r["regex"]), " "))).cast("long").alias("minus_words"),
                    r["rank"].alias("rank"),
                    r["label"].alias("label"),
                    r["certainty"].alias("certainty"),
                ),
            ),
        )
    )
    found = places.select(
        "key",
        "n_words",
        F.filter(base, lambda b: b["label"].isNotNull()).alias("base"),
        F.sort_array(F.filter(matches, lambda m: m["minus_words"] < 0)).alias("matches"),
    )
    # Sorted by start and then longest first, a detection lies inside an earlier one if it ends no later.
    ends = lambda m: m["start"] - m["minus_words"]
    kept = F.filter(
        "matches",
        lambda m, i: (i == 0)
        | (ends(m) > F.coalesce(F.array_max(F.transform(F.slice("matches", F.greatest(i - 4 * REACH, F.lit(0)) + 1, F.least(i, F.lit(4 * REACH))), ends)), F.lit(-1))),
    )
    named = found.select("key", "n_words", "base", kept.alias("kept"))
    labels = lambda column: F.array_distinct(F.transform(column, lambda d: d["label"]))
    return named.select(
        F.col("key").alias(key),
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda b: b["start"])).alias("first_word"),
        F.array_max(F.transform("base", lambda b: b["start"])).alias("last_word"),
        F.array_join(F.sort_array(labels("base")), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(labels("base"), labels("kept"))), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("kept", lambda d: d["certainty"])), F.lit(0.0)).alias("score"),
        F.transform("kept", lambda d: F.struct(d["start"].alias("start"), (-d["minus_words"]).alias("words"), d["label"].alias("label"))).alias("detections"),
    )
