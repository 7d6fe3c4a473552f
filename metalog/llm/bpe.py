"""Byte-level BPE as a streaming transducer with bounded lookahead.

A merge list decides how far to the right a token can depend on its context: a
merge is only prevented by an earlier merge that claims the end of its right
part, which in turn is only prevented by a still earlier one. The longest such
chain gives the lookahead after which a token is final (``merge_lookahead``).
The encoder therefore reads a text piece by piece, emits the tokens that can no
longer change and keeps only the rest, however long the text is.

A cut is checked before it is made: encoded by itself, the rest must give the
tokens that it has in its context. So a cut never falls where it would change how
the text is split into words.
"""

from __future__ import annotations

import codecs
import functools
import json
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import tiktoken

#: The split pattern of byte-level BPE vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text read at once.
CHUNK = 1 << 16


def _byte_of_char() -> dict[str, int]:
    """Vocabulary files write each byte as a printable character: itself where it is printable, else from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def merge_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token's end that can still change it, at most, under this merge list."""
    claimed: dict[bytes, int] = {}  # by left part: how far merges so far reach beyond it
    inside: dict[bytes, int] = {}  # by token: how far the merges reach that could break it up from the right
    for left, right in merges:
        reach = max(claimed.get(right, 0), inside.get(right, 0))
        inside[left + right] = max(reach, inside.get(left + right, 0))
        claimed[left] = max(claimed.get(left, 0), len(right) + reach)
    return max([1, *claimed.values(), *inside.values()])


class ByteBpe:
    """Encodes as the vocabulary file defines, special tokens inside texts included."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        as_bytes = _byte_of_char()
        vocab = {bytes(as_bytes[c] for c in word): i for word, i in spec["model"]["vocab"].items() if all(c in as_bytes for c in word)}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merges = [(bytes(as_bytes[c] for c in a), bytes(as_bytes[c] for c in b)) for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes([b]): b for b in range(256)}
        for left, right in self.merges:
            ranks.setdefault(left + right, len(ranks))
        top = len(ranks)
        self._ids = np.zeros(top + len(self.special), "<u4")
        for token, rank in ranks.items():
            self._ids[rank] = vocab[token]
        specials = {}
        for i, (text, number) in enumerate(self.special.items()):
            specials[text] = top + i
            self._ids[top + i] = number
        self._engine = tiktoken.Encoding("byte-bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=specials)
        self.bytes_of = {int(self._ids[rank]): token for token, rank in ranks.items()}
        self.bytes_of |= {number: text.encode() for text, number in self.special.items()}
        self._sizes = np.zeros(max(self.bytes_of) + 1, np.int64)
        for number, token in self.bytes_of.items():
            self._sizes[number] = len(token)
        # A word boundary depends on three more characters (contractions), a special token on its own length.
        self.lookahead = merge_lookahead(self.merges) + max([16, *(4 * len(s) for s in self.special)])

    def _codes(self, text: str) -> np.ndarray:
        return self._ids[self._engine.encode_to_numpy(text, allowed_special="all")]

    def stream(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Codes (little-endian unsigned 32-bit) of the joined chunks, as soon as they are final."""
        rest = ""
        for chunk in chunks:
            codes, rest = self._stable(rest + chunk)
            yield codes
        yield self._codes(rest).tobytes()

    def _stable(self, text: str) -> tuple[bytes, str]:
        """The codes at the start of ``text`` that no further text can change, and what is left."""
        raw = text.encode()
        if len(raw) <= self.lookahead:
            return b"", text
        codes = self._codes(text)
        ends = np.cumsum(self._sizes[codes])
        for i in range(int(np.searchsorted(ends, len(raw) - self.lookahead, side="right")), 0, -1):
            end = int(ends[i - 1])
            if raw[end] & 0xC0 != 0x80:  # not inside a character
                rest = raw[end:].decode()
                if np.array_equal(self._codes(rest), codes[i:]):
                    return codes[:i].tobytes(), rest
        return b"", text

    def encode(self, text: str) -> Iterator[bytes]:
        """Codes of one text, piece by piece, packed as little-endian unsigned 32-bit integers."""
        return self.stream(text[i : i + CHUNK] for i in range(0, len(text), CHUNK))

    def decode(self, pieces: Iterable[bytes]) -> Iterator[str]:
        """Text of packed codes, piece by piece; an incremental decoder holds back unfinished characters."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for piece in pieces:
            yield machine.decode(b"".join(map(self.bytes_of.__getitem__, array("I", piece))))
        yield machine.decode(b"", final=True)


@functools.lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The encoder for a vocabulary file, read once in each Python process."""
    return ByteBpe(path)
