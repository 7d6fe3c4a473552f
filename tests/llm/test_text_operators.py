"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests; some are odd on purpose.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from metalog.llm import bpe, html_text, license_scan, ngram_join, packing, quality_rules, substring_dedup, token_codec, token_counts, topk_search, toxicity
from metalog.llm.page_layouts import sample_pages
from metalog.llm.queries import VOCABULARY

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 160))) for _ in range(60)]
    near = [" ".join(w if rng.random() > 0.02 else "changed" for w in prose[i % 4].split()) for i in range(40)]
    odd = [None, "", " \n\t", "x", "a b", "A  b", PASSAGE, f"before {PASSAGE} after", f"{PASSAGE}\n{PASSAGE}", "a" * 3000, "MIT License\nmit licence, Apache License",
           "licensed under the GNU General Public License, version 3", "<|endoftext|>a <|endoftext|>", "don't 'tis   ok\n\n", "é中😀 \x00\x85", "a | b | c | d | e", "#$% " * 40]
    return [*prose, *prose[:9], *near, *odd, " ".join(vocabulary * 30)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, with further columns whose names clash with results."""
    rows = [(i, t, "k", 1.0, [1]) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, score double, words array<int>").repartition(5)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_file(vocabulary)


def _ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_codec_and_counts_equal_the_tokenizer(docs, texts, vocabulary, tokenizer):
    digests = {r.doc_id: r for r in token_codec.round_trip_digests(docs, "doc_id", "text", vocabulary).collect()}
    counts = {r.doc_id: r for r in token_counts.count_tokens(docs, "doc_id", "text", vocabulary).collect()}
    assert len(digests) == len(counts) == len(texts)
    for i, text in texts.items():
        ids = _ids(tokenizer, text)
        assert digests[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert (counts[i].n_bytes, counts[i].n_tokens) == (len((text or "").encode()), len(ids))


def test_streamed_codes_do_not_depend_on_the_cuts(vocabulary, tokenizer):
    encoder, rng = bpe.load(vocabulary), random.Random(1)
    for _ in range(300):
        text = "".join(rng.choices([*"abet  \n'sdß中!1.", "<|endoftext|>", " the", "ing"], k=rng.randint(1, 1200)))
        size = rng.choice([7, 60, 250])
        codes = b"".join(encoder.stream(text[i : i + size] for i in range(0, len(text), size)))
        assert np.frombuffer(codes, "<u4").tolist() == _ids(tokenizer, text)


@pytest.mark.parametrize("part", ["a", "'", "'s", "!'ll ", " ", "\n\n ", "😀", "中文", " the ing", "<|endoftext|>", "it's 12 o'clock\t  "])
def test_long_texts_leave_the_encoder_in_pieces(vocabulary, tokenizer, part):
    codec = bpe.load(vocabulary)
    text = part * (150_000 // len(part)) + "end"
    pieces = list(codec.encode(text))
    assert np.frombuffer(b"".join(pieces), "<u4").tolist() == _ids(tokenizer, text)
    assert "".join(codec.decode(pieces)) == text
    assert len(pieces) == 4 and len(pieces[-1]) <= 8 * codec.lookahead  # the rest that is kept stays short


def test_packing_places_every_id_once(docs, texts, vocabulary, tokenizer):
    pieces = packing.pack(docs, "doc_id", "text", vocabulary, capacity=1024).collect()
    sequences: dict[int, list] = {}
    whole: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        whole.setdefault(p.doc_id, []).append((p.start, bytes(p.ids)))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
    for i, text in texts.items():
        assert np.frombuffer(b"".join(b for _, b in sorted(whole[i])), "<u4").tolist() == [*_ids(tokenizer, text), packing.SEPARATOR]


def test_licences(docs, texts):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs, "doc_id", "text").collect()}
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        places = [(at, label) for phrase, label in license_scan.BASE_PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        assert (found[i].n_words, found[i].n_base) == (len(words), len(places))
        assert (found[i].first_word, found[i].last_word) == (min(starts, default=None), max(starts, default=None))
        assert found[i].base_labels == ",".join(sorted({label for _, label in places}))
    labels = {texts[i]: r.labels for i, r in found.items()}
    assert labels["licensed under the GNU General Public License, version 3"] == "gpl,gpl-3.0"


def test_every_licence_signature_is_found_alone(spark):
    rows = []
    for label, regex, _, _ in license_scan.read_rules():
        full = re.sub(r"\.\{\d+,\d+\}\?", "some name ", regex).replace("[sc]", "c").replace("  ", " ")
        longest = re.sub(r"\(([^|)]*)[^)]*\)\??", r"\1", full).replace("?", "")
        shortest = re.sub(r" ?\w\?| \?", "", re.sub(r"\([^)]*\)\?", "", re.sub(r"\(([^|)]*)\|[^)]*\)(?!\?)", r"\1", full)))
        rows += [(label, form.strip().replace(" ", gap)) for form in (longest, shortest) for gap in (" ", "-", "\n", " \n * ")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "label string, text string").select(F.struct("label", "text").alias("key"), "text"), "key", "text")
    assert [(r.key, r.labels) for r in found.collect() if r.key.label not in r.labels.split(",") or not r.score] == []


def test_a_version_keeps_its_licence_label(spark):
    wanted = {"Llama 2 Community License": "llama", "Apache License 1.1": "apache,apache-1.1", "Apache Software License, Version 1.0": "apache-1.0", "MPL 2.0": "mpl-2.0"}
    found = license_scan.scan_licenses(spark.createDataFrame([(t,) for t in wanted], "text string"), "text", "text")
    assert {r.text: r.labels for r in found.collect()} == wanted


@pytest.mark.parametrize("regex", ["apache (software )?licen[sc]e", "llama (2 |3 )?community", "share non ?commercial"])
def test_a_signature_must_start_with_two_literal_words(regex):
    with pytest.raises(ValueError, match="two literal words"):
        license_scan._keyword(regex)


def test_quality_counts(docs, texts):
    found = {r.doc_id: r for r in quality_rules.judge(docs, "doc_id", "text").collect()}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        runs = [tuple(words[j : j + 8]) for j in range(len(words) - 7)]
        often = Counter(runs)
        repeated = {k for j, run in enumerate(runs) if often[run] > 1 for k in range(j, j + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert found[i].n_dup_lines == len(lines) - len(set(lines)) and found[i].n_symbols == len(re.findall(quality_rules.SYMBOLS, text or ""))
        assert not (found[i].kept and found[i].base_failed)
    kept = quality_rules.keep_clean(docs, "text")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}


def test_kept_documents_lose_their_failed_lines(spark):
    prose = " ".join(f"word{i}" for i in range(40))
    rows = [
        (1, f"Home | News | Shop | Help |\n{prose}\n\nAccept all cookies\nlast line\n", 7),
        (2, f"{prose}\n\n last  line\nlast line\nlast line\n", None),
        (3, "Home | News | Shop | Help |", 27),
    ]
    kept = corpus_pipeline.drop_poor(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars int"), "")
    left = f"{prose}\n\nlast line\n"
    assert sorted(map(tuple, kept.collect())) == [(1, left, len(left)), rows[1]]


def test_verdict_follows_the_lines_that_fail(spark):
    refrain = "sing it again with all of us"
    verses = [" ".join(f"verse{i}word{j}" for j in range(5)) for i in range(12)]
    rng = random.Random(4)
    lines = [*verses, refrain, "Home | News | Shop | Help |", "---", "...", "Accept all cookies", "", "« Oui ! »", "## a ## b", "read more about it here"]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randint(1, 30))) for i in range(200)}
    texts[900] = "\n".join(x for v in verses for x in (v, refrain))  # a song
    found = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "doc_id", "text").collect()}
    failing = {"Home | News | Shop | Help |", "---", "...", "Accept all cookies", "## a ## b", "read more about it here"}
    for i, text in texts.items():
        parts = text.split("\n")
        left = sum(len(x) for x in parts if x not in failing)
        assert found[i].kept == (not found[i].base_failed and (left >= 0.5 * sum(map(len, parts)) or not failing & set(parts))), text
    assert found[900].kept and found[900].n_dup_lines == 11


def test_repeats_go_from_all_but_the_first(docs, texts):
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(docs, "doc_id", "text").select("row.doc_id", "n_words", "n_removed", "kept").collect()}
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i, w in words.items():
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    for i, w in words.items():
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(j, j + 13)}
        assert (found[i].n_words, found[i].n_removed, found[i].kept) == (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))


def test_components_equal_brute_force(docs, texts):
    found = {r.doc_id: r for r in ngram_join.link_documents(docs, "doc_id", "text").collect()}
    words = {i: WORD.findall((t or "").encode().translate(ngram_join.LOWER).decode()) for i, t in texts.items()}
    sets = {i: {tuple(w[j : j + 4]) for j in range(max(1, len(w) - 3))} if w else set() for i, w in words.items()}
    least = {i: i for i in sets}
    for _ in range(6):
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    least[a] = least[b] = min(least[a], least[b])
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), least[i]) for i in sets}


def test_empty_tables_give_empty_results(docs, vocabulary):
    none = docs.where("doc_id < 0")
    results = [
        license_scan.scan_licenses(none, "doc_id", "text"), quality_rules.judge(none, "doc_id", "text"), substring_dedup.remove_repeats(none, "doc_id", "text"),
        ngram_join.link_documents(none, "doc_id", "text"), token_counts.count_tokens(none, "doc_id", "text", vocabulary), packing.pack(none, "doc_id", "text", vocabulary),
        html_text.extract_text(none, "doc_id", "text"), toxicity.score_documents(none, none.withColumn("toxic", F.lit(1)))]
    assert all(r.count() == 0 for r in results)


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 0.05, 6).round(2).tolist()) for i in range(300)]  # small numbers, so many ties
    odd = [(300, None), (301, [float("nan")] * 6), (302, [None] * 6), (303, [float("inf")] + [0.0] * 5)]
    vectors = topk_search.quantized(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    found = sorted(map(tuple, topk_search.search(vectors.where("id % 20 = 0"), vectors, 7).collect()))
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows}
    wanted = [(q, n + 1, i, -s) for q in whole if q % 20 == 0 for n, (s, i) in enumerate(sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:7])]
    assert found == sorted(wanted)


def test_repeated_ids_are_one_query_and_one_candidate(spark):
    rng = np.random.default_rng(4)
    rows = [(i % 40, rng.integers(-9, 9, 5).tolist()) for i in range(100)]
    rows += rows[:30] + [rows[0]] * 12
    vectors = spark.createDataFrame(rows, "id long, weights array<long>")
    found = sorted(map(tuple, topk_search.search(vectors.where("id % 10 = 0"), vectors, 7).collect()))
    best: dict[int, dict[int, int]] = {}
    for q, a in rows:
        for i, b in rows:
            if q % 10 == 0 and i != q:
                best.setdefault(q, {})[i] = max(int(np.dot(a, b)), best.get(q, {}).get(i, -(10**9)))
    assert found == [(q, n + 1, i, s) for q in sorted(best) for n, (i, s) in enumerate(sorted(best[q].items(), key=lambda x: (-x[1], x[0]))[:7])]


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(8)
    plain = ["".join(rng.choices("aeilnrst", k=rng.randint(2, 6))) for _ in range(600)]
    rows = []
    for i in range(1600):
        toxic = int(rng.random() < 0.2)
        words = rng.choices(plain, k=rng.randint(5, 80)) + ["badword", "slurword"] * toxic  # invented marks of toxic text
        rng.shuffle(words)
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame([*rows, (5000, None, None), (5001, "", None)], "doc_id long, text string, toxic int")
    scores = {r.doc_id: r for r in toxicity.score_documents(table.drop("toxic"), table.select("doc_id", "toxic")).collect()}
    held = [(scores[i].predicted, y) for i, _, y in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert all(scores[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i in scores)
    assert np.mean([p == y for p, y in held]) > 0.97 and 0 <= scores[5000].score < toxicity.THRESHOLD


def test_repeated_documents_and_clashing_columns_are_scored(spark):
    rows = [(i % 30, f"word{i % 7} {'badword' * (i % 2)}", i % 2, 0.5) for i in range(90)] + [(1, "other text", 1, 0.5), (1, None, 1, 0.5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    scored = toxicity.score_documents(table, table.select("doc_id", "toxic"))
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"] and scored.count() == len(rows)


def test_training_rows_of_very_many_labels(spark):
    labels = spark.range(30_000_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("toxic"))
    docs = spark.range(30_000_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    assert 5 <= toxicity.training_rows(docs, labels, "doc_id", "text", "toxic", rows=20).count() <= 50


def test_main_text_of_held_out_layouts(spark):
    field = html_text.trained_field()
    pages = [html_text.read_blocks(p) for p in sample_pages(150, seed=77)]
    right = [all(label == truth for label, (_, _, truth) in zip(field.decode(p), p, strict=True)) for p in pages]
    assert np.mean(right) > 0.97
    page = "<html><nav><a>menu</a></nav><article><h1>A &amp; b</h1><p>One  line<br>goes on.<p>Two.</article><div class='comments'><p>Reader says.</p></div><footer>&copy; x</footer>"
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<script>x</script>")], "page_id long, html string")
    assert {r.page_id: r.text for r in html_text.extract_text(rows, "page_id", "html").collect()} == {1: "A & b\nOne line goes on.\nTwo.", 2: "", 3: "", 4: ""}


@pytest.mark.parametrize("theme", ["comments-open", "right-sidebar has-footer-widgets", "no-js nav-open"])
@pytest.mark.parametrize("holder", ["article", "main", "div class='content'"])
def test_a_theme_and_a_header_hide_no_article(theme, holder):
    body = "<header class='entry-header'><h1>The headline here</h1></header><p>First paragraph, long enough to read.</p><p>Second one.</p>"
    page = f"<html class='{theme}'><body class='{theme}'><nav><a href='/'>Home</a></nav><{holder}>{body}</{holder.split()[0]}><footer>Foot</footer></body></html>"
    blocks = html_text.read_blocks(page)
    kept = [text for (text, _, _), main in zip(blocks, html_text.trained_field().decode(blocks), strict=True) if main]
    assert kept == ["The headline here", "First paragraph, long enough to read.", "Second one."]


@pytest.mark.parametrize("start", ["<body>", "<div>", "<img src=x>", ""])
def test_a_head_without_end_tag_hides_no_text(start):
    page = f"<html><head><meta charset=utf-8><title>Name</title><style>p {{}}</style>\n{start}First words.<p>More words.</p></html>"
    assert [text for text, _, _ in html_text.read_blocks(page)] == ["First words.", "More words."]
