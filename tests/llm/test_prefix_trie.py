"""The prefix trie of conversations against one built turn by turn. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from metalog.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, words int, rank string"


def _rows() -> list[tuple]:
    rng = random.Random(6)
    rows = []
    for c in rng.sample(range(400), 220):
        for t in range(rng.choice([1, 1, 2, 3, 4, 5, 9])):
            rows.append((c, t, rng.choice(["user", "user", None]), rng.choice(["a b", "c", "", None, "d\te f"]) if t < 4 else f"own {c % 3}", 1, "x"))
    rows += [(500 + c, t, "user", f"turn {t}", 1, "x") for c in range(3) for t in range(1300)]  # long copies
    rows += [(700, None, "user", "first", 1, "x"), (700, -5, "user", "second", 1, "x"), (700, 3, "user", "third", 1, "x"), (700, 3, "user", "third", 1, "x")]
    return rows


def _rebuilt(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    own: dict[int, list] = {}
    for c, turn, role, text, *_ in rows:
        own.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [x[2:] for x in sorted(v, key=lambda x: x[:2])] for c, v in own.items()}
    taken = {c: zlib.crc32(str(c).encode()) % 4 for c in turns}
    return {c: turns.get(c - c % 20, [])[: taken[c]] + v[taken[c] :] for c, v in turns.items()}


def _brute_force(rebuilt: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children: dict[tuple, list[tuple]] = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        words = len(re.findall(prefix_trie.WORD, node[-1][1])) if node else 0
        leaves[node] = sum(leaves[x] for x in below) if below else 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[x] for x in below)
        ends = sorted(c for c in members[node] if len(rebuilt[c]) == len(node))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        out.append((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], digest))
    return sorted(out, key=lambda x: x[:2])


def _trie(table) -> list[tuple]:
    found = prefix_trie.prefix_trie(prefix_trie.share_openings(prefix_trie.number_turns(table)))
    return sorted(map(tuple, found.collect()), key=lambda x: x[:2])


def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 7)
    rows = _rows()
    table = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA).repartition(5)
    assert _trie(table) == _brute_force(_rebuilt(rows))


def test_trie_of_few_or_no_conversations(spark):
    assert _trie(spark.createDataFrame([], SCHEMA)) == []
    one = [(21, 0, "user", "hello you", 1, "x")]
    assert _trie(spark.createDataFrame(one, SCHEMA)) == _brute_force(_rebuilt(one))


@pytest.mark.parametrize("seed", range(5))
def test_extents_equal_a_walk_to_both_sides(seed):
    rng = np.random.default_rng(seed)
    shared = rng.integers(0, 4, 1 + 13 * seed)
    rows, levels = rng.integers(0, len(shared), 60), rng.integers(1, 4, 60)
    first, last = prefix_trie._extents(shared, rows, levels)
    for r, n, a, b in zip(rows, levels, first, last, strict=True):
        i = j = r
        while i > 0 and shared[i] >= n:
            i -= 1
        while j + 1 < len(shared) and shared[j + 1] >= n:
            j += 1
        assert (a, b) == (i, j)
