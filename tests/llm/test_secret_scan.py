"""Credentials found in texts. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from metalog.llm import secret_scan
from metalog.llm.credential_formats import FORMATS, credentials, ordinary_tokens

SCHEMA = "id long, text string, spans string, n_hex int"


def _texts() -> dict[int, str | None]:
    rng = random.Random(9)
    parts = ["password", "Token", "api_key", "APIKEY", "ſecret", " ", "  ", ":", "=", '"', "'", "AKIA", "AKIAAKIA", "ABCDEFGHIJKLMNOP", "0123456789abcdef", "ab12", "é", "😀", "\n", "hunter2made", "x", "/+", "secret=abcde"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300)]
    odd = [None, "", "secret", "token: 12345", "token: 123456", "AKIA" + "B" * 15, "AKIA" + "B" * 16, "f" * 23, "f" * 24, "g" * 90_000 + " password=made-up", "a1" * 40_000]
    return dict(enumerate([*texts, *odd]))


def _patterns(text: str) -> list[tuple[str, int, int]]:
    """The fixed patterns, written out and matched one by one."""
    found = []
    value = r"[A-Za-z0-9+/_.=-]"
    for m in re.finditer(rf"""(?ai:password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?({value}+)""", text):
        found += [("assign", *m.span())] if len(m[1]) >= 6 else []
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda x: (x[1], ["assign", "access", "hex"].index(x[0])))


def test_fixed_patterns_are_all_kept(spark):
    texts = _texts()
    rows = [(i, t, "x", 1) for i, t in texts.items()]
    found = secret_scan.scan_secrets(spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(4), "id", "text").collect()
    assert len(found) == len(texts) + 1
    for r in found:
        wanted = _patterns(texts[r.id] or "")
        listed = [":".join(map(str, x)) for x in wanted]
        kinds = [k for k, _, _ in wanted]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(kinds.count(k) for k in ("assign", "access", "hex"))
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [x for x in r.spans.split(",") if x.split(":")[0] in secret_scan.PATTERNS] == listed


def test_learned_formats_are_found_alone_in_a_text(spark):
    keys = [(name, key) for name in FORMATS for key in credentials(name, 40, seed=99)]
    rows = [(i, f"é see {key}. Then", "x", 1) for i, (_, key) in enumerate(keys)]
    found = {r.id: r.spans.split(",") for r in secret_scan.scan_secrets(spark.createDataFrame(rows, SCHEMA), "id", "text").collect()}
    right = [f"{name}:6:{6 + len(key)}" in found[i] for i, (name, key) in enumerate(keys)]
    assert np.mean(right) > 0.97


def test_ordinary_tokens_are_left_alone():
    formats = secret_scan.known_formats()
    assert all(not secret_scan.find_secrets(token, formats)[1] for token in ordinary_tokens(4000, seed=99))


def test_a_format_is_learned_from_any_labelled_samples():
    rng = random.Random(3)
    sample = lambda: "corp-" + "".join(rng.choices("XYZ0123456789", k=24))
    formats = secret_scan.Formats({"corp": [sample() for _ in range(150)]}, ordinary_tokens(1000))
    assert len(formats.automata["corp"].seen) < 12
    assert [kind for kind, _, _ in secret_scan.find_secrets(f"id {sample()} and corp-abcdefghijklmnopqrstuvwx", formats)[1]] == ["corp"]


def test_no_documents_give_no_rows(spark):
    assert secret_scan.scan_secrets(spark.createDataFrame([], SCHEMA), "id", "text").collect() == []
