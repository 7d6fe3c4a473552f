"""Credentials in texts: fixed patterns, and key formats learned from labelled samples.

A format is learned by grammar inference. The samples of one service form a prefix
tree; states whose continuations do not differ statistically are merged, which turns
the tree into a small probabilistic automaton. Every long token of a text is then
scored by how much likelier a format makes it than ordinary tokens, for which an
automaton is learned the same way.
"""

from __future__ import annotations

import functools
import hashlib
import math
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import keyed_text, per_text
from .credential_formats import FORMATS, credentials, ordinary_tokens

#: The fixed patterns in the order in which spans of one start are listed, with the group whose length counts and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: Tokens long enough to be a key.
CANDIDATE = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]{18,}[A-Za-z0-9_-]")
#: Made-up samples to learn each format from.
SAMPLES = 200
#: Error rate at which two states count as different.
ALPHA = 0.05
#: Bits by which a format must explain a token better than ordinary tokens do.
MIN_BITS = 24.0
#: Least share that characters a state has never seen get in all, for ordinary tokens.
UNSEEN = 0.02


class Automaton:
    """Probabilistic automaton: for each state, how often it was passed, how often it ended a sample, and what followed."""

    def __init__(self, samples: Iterable[str], alpha: float = ALPHA):
        self.seen, self.ends = [0], [0]
        self.counts: list[dict[str, int]] = [{}]
        self.next: list[dict[str, int]] = [{}]
        for sample in samples:
            self._add(sample)
        self._margin = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    def _add(self, sample: str) -> None:
        state = 0
        self.seen[0] += 1
        for char in sample:
            if char not in self.next[state]:
                self.next[state][char] = len(self.seen)
                self.seen.append(0)
                self.ends.append(0)
                self.counts.append({})
                self.next.append({})
            self.counts[state][char] = self.counts[state].get(char, 0) + 1
            state = self.next[state][char]
            self.seen[state] += 1
        self.ends[state] += 1

    def _differ(self, a: int, b: int) -> bool:
        """Whether ends or continuations of two states, or of states that follow both, differ beyond chance (Hoeffding's bound)."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.seen[a], self.seen[b]
            limit = self._margin * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > limit:
                return True
            if limit >= 1:  # too few samples to tell these and all that follow apart
                continue
            x, y = self.counts[a], self.counts[b]
            if any(abs(x.get(c, 0) / n - y.get(c, 0) / m) > limit for c in x.keys() | y.keys()):
                return True
            todo += [(self.next[a][c], self.next[b][c]) for c in x.keys() & y.keys() if self.next[a][c] != self.next[b][c]]
        return False

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to the state ``into`` and to those that follow it."""
        todo = [(into, tree)]
        while todo:
            into, tree = todo.pop()
            self.seen[into] += self.seen[tree]
            self.ends[into] += self.ends[tree]
            for char, n in self.counts[tree].items():
                self.counts[into][char] = self.counts[into].get(char, 0) + n
                if char in self.next[into]:
                    todo.append((self.next[into][char], self.next[tree][char]))
                else:
                    self.next[into][char] = self.next[tree][char]

    def _merge_states(self) -> None:
        """Settle states one by one, most used first: each is merged into a settled one that it does not differ from, or kept."""
        settled = [0]
        while True:
            known = set(settled)
            fringe = [(self.seen[t], s, c, t) for s in settled for c, t in self.next[s].items() if t not in known]
            if not fringe:
                break
            _, source, char, state = max(fringe)
            same = next((s for s in reversed(settled) if not self._differ(s, state)), None)
            if same is None:
                settled.append(state)
            else:
                self.next[source][char] = same
                self._fold(same, state)
        place = {s: i for i, s in enumerate(settled)}
        self.seen, self.ends, self.counts = ([x[s] for s in settled] for x in (self.seen, self.ends, self.counts))
        self.next = [{c: place[t] for c, t in self.next[s].items()} for s in settled]
        # As many characters as were seen once are likely still to come (Good-Turing).
        self.unseen = [list(x.values()).count(1) / n for x, n in zip(self.counts, self.seen, strict=True)]

    def bits(self, token: str, unseen: float = 0.0) -> float:
        """Logarithm to base 2 of the token's probability.

        Characters that a state has never seen get the share of those it has seen
        once, ``unseen`` at least, and leave the state as it is. In fixed text no
        character is that rare, so any other one makes the probability 0.
        """
        state, total = 0, 0.0
        for char in token:
            new = max(unseen, self.unseen[state])
            n = self.counts[state].get(char, 0)
            share = n / self.seen[state] * (1 - new) if n else new / 64
            if not share:
                return -math.inf
            total += math.log2(share)
            state = self.next[state].get(char, state)
        share = self.ends[state] / self.seen[state] or unseen / 64
        return total + math.log2(share) if share else -math.inf


class Formats:
    """Automata by label, and one of ordinary tokens."""

    def __init__(self, labelled: dict[str, list[str]], ordinary: list[str]):
        self.automata = {label: Automaton(samples) for label, samples in sorted(labelled.items())}
        self.ordinary = Automaton(ordinary)

    def best(self, token: str) -> tuple[str, float]:
        """The label that explains the token best, and by how many bits better than ordinary tokens."""
        label, bits = max(((label, a.bits(token)) for label, a in self.automata.items()), key=lambda x: x[1])
        return label, bits - self.ordinary.bits(token, UNSEEN) if bits > -math.inf else bits


@functools.cache
def known_formats() -> Formats:
    """Formats of the services in :data:`.credential_formats.FORMATS`, learned once in each process that asks."""
    return Formats({name: credentials(name, SAMPLES) for name in FORMATS}, ordinary_tokens(10 * SAMPLES))


def find_secrets(text: str, formats: Formats) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Spans (kind, start, end) of the fixed patterns, and those of tokens in a learned format."""
    fixed = []
    for kind, (pattern, group, least) in PATTERNS.items():
        fixed += [(kind, *m.span()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    fixed.sort(key=lambda x: x[1])  # stable, so kinds keep their order where starts are equal
    learned = []
    for m in CANDIDATE.finditer(text):
        label, bits = formats.best(m[0])
        if bits >= MIN_BITS:
            learned.append((label, *m.span()))
    return fixed, learned


def scan_secrets(docs: DataFrame, key: str, text: str, formats: Formats | None = None) -> DataFrame:
    """One row for each input row: ``key``, counts of the fixed patterns, ``base_sha256`` and ``spans``.

    ``spans`` lists all spans as kind:start:end in code points, by start;
    ``base_sha256`` is the digest of such a list of the fixed patterns alone. A null
    or empty text has no spans. Repeated rows are scanned each; other columns are
    not read. ``formats`` are the learned formats, by default :func:`known_formats`.
    """
    learned = formats or known_formats()

    def make():
        def one(body: str) -> tuple[int, int, int, str, str]:
            fixed, more = find_secrets(body, learned)
            kinds = [kind for kind, _, _ in fixed]
            listed = lambda spans: ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
            digest = hashlib.sha256(listed(fixed).encode()).hexdigest()
            return *(kinds.count(k) for k in PATTERNS), digest, listed(sorted(fixed + more, key=lambda x: x[1]))

        return one

    found = per_text(keyed_text(docs, key, text), "n_assign long, n_access long, n_hex long, base_sha256 string, spans string", make)
    return found.select(F.col("key").alias(key), *found.columns[1:])
