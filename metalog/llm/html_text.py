"""Main text of web pages, by a linear-chain conditional random field.

A page is read as a sequence of leaf blocks. Each block is described by the tags,
classes and roles of its ancestors and by its text; neighbouring labels depend on
each other. The field is trained on labelled pages and decoded by Viterbi.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterable
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import keyed_text, per_text
from .page_layouts import sample_pages

#: Elements that begin and end a block.
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html"
    " label legend li main menu nav ol option p pre section select summary table tbody td textarea tfoot th thead title tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("script style head title noscript template textarea select option button iframe svg object".split())
#: Elements that can stand in a head; any other ends it, and so does text.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: A start tag of the key ends an open element of these kinds.
CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: An open paragraph ends where one of these begins.
ENDS_PARAGRAPH = BLOCKS - {"button", "label", "legend", "option", "select", "textarea", "td", "th", "tr"}
TRAINING_PAGES = 500

Block = tuple[str, list[str], bool]  # text, features, whether a label says it is main text


class _Reader(HTMLParser):
    """Collects the blocks of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...], bool | None]] = []
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.linked = 0
        self.hidden = 0

    def _flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            marks = [m for _, _, m in self.open if m is not None]
            self.blocks.append((text, self._features(text), bool(marks and marks[-1])))
        self.text.clear()
        self.linked = 0

    def _features(self, text: str) -> list[str]:
        found = {word for _, words, _ in self.open for word in words}
        found.add(f"in:{next((t for t, _, _ in reversed(self.open) if t in BLOCKS), '')}")
        found.add(f"size:{min(8, len(text).bit_length())}")
        found.add(f"links:{4 * self.linked // len(text)}")
        found.add(f"end:{text[-1] in '.!?…'}")
        if text[0] == "©":
            found.add("copyright")
        return sorted(found)

    def _pop(self, at: int) -> None:
        self.hidden -= sum(t in HIDDEN for t, _, _ in self.open[at:])
        del self.open[at:]

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._pop(-1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in BLOCKS:
            self._flush()
            closing = CLOSES.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in closing:
                    self._pop(i)
                    break
                if self.open[i][0] in BLOCKS:
                    break
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            return
        own = dict(attrs)
        words = [f"tag:{tag}"] if tag in BLOCKS else []
        # What a theme says about the whole page tells no block from another.
        for name in () if tag in ("html", "body") else ("class", "id", "role"):
            words += [f"word:{w}" for w in re.split(r"[^a-z]+", (own.get(name) or "").lower()) if w]
        self.open.append((tag, tuple(words), True if "data-main" in own else False if "data-rest" in own else None))
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._pop(i)
                break

    def handle_data(self, data: str) -> None:
        if self.hidden and data.strip():
            self._end_head()
        if not self.hidden:
            self.text.append(data)
            if any(t == "a" for t, _, _ in self.open[-3:]):
                self.linked += len(data.strip())


def read_blocks(html: str) -> list[Block]:
    """Blocks of a page in page order; broken markup is read as far as it goes."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader._flush()
    return reader.blocks


class ChainField:
    """Two labels (0 rest, 1 main text), a weight for each feature and for each step between labels."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.steps = [[0.0, 0.0], [0.0, 0.0]]

    def _scores(self, page: list[Block]) -> list[float]:
        """How much each block favours main text."""
        get = self.weights.get
        return [sum(get(f, 0.0) for f in features) for _, features, _ in page]

    def decode(self, page: list[Block]) -> list[int]:
        """The likeliest labels of all blocks together (Viterbi)."""
        if not page:
            return []
        scores, s = self._scores(page), self.steps
        best, back = (0.0, scores[0]), []
        for score in scores[1:]:
            from_0 = int(best[1] + s[1][0] > best[0] + s[0][0])
            from_1 = int(best[1] + s[1][1] > best[0] + s[0][1])
            back.append((from_0, from_1))
            best = (best[from_0] + s[from_0][0], best[from_1] + s[from_1][1] + score)
        labels = [int(best[1] > best[0])]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]

    def fit(self, pages: Iterable[list[Block]], passes: int = 12, rate: float = 0.3, decay: float = 1e-4) -> ChainField:
        """Raise the likelihood of the labels by gradient steps with a rate for each weight (AdaGrad)."""
        pages = [p for p in pages if p]
        seen: dict[str, float] = {}
        seen_steps = [[1e-6, 1e-6], [1e-6, 1e-6]]
        for _ in range(passes):
            for page in pages:
                chances, pairs = self._marginals(page)
                for (_, features, label), chance in zip(page, chances, strict=True):
                    gap = label - chance
                    for f in features:
                        g = gap - decay * self.weights.get(f, 0.0)
                        seen[f] = seen.get(f, 1e-6) + g * g
                        self.weights[f] = self.weights.get(f, 0.0) + rate * g / math.sqrt(seen[f])
                for a in (0, 1):
                    for b in (0, 1):
                        real = sum(x[2] == a and y[2] == b for x, y in zip(page, page[1:], strict=False))
                        g = real - pairs[a][b]
                        seen_steps[a][b] += g * g
                        self.steps[a][b] += rate * g / math.sqrt(seen_steps[a][b])
        return self

    def _marginals(self, page: list[Block]) -> tuple[list[float], list[list[float]]]:
        """Chance of main text for each block, and expected number of each step (forward-backward)."""
        local = [(1.0, math.exp(max(-30.0, min(30.0, x)))) for x in self._scores(page)]
        step = [[math.exp(x) for x in row] for row in self.steps]
        ahead = [local[0]]
        for own in local[1:]:
            last = ahead[-1]
            new = [own[b] * (last[0] * step[0][b] + last[1] * step[1][b]) for b in (0, 1)]
            total = new[0] + new[1]
            ahead.append((new[0] / total, new[1] / total))
        behind = [(1.0, 1.0)]
        for own in reversed(local[1:]):
            after = behind[-1]
            new = [step[a][0] * own[0] * after[0] + step[a][1] * own[1] * after[1] for a in (0, 1)]
            total = new[0] + new[1]
            behind.append((new[0] / total, new[1] / total))
        behind.reverse()
        chances = [a[1] * b[1] / (a[0] * b[0] + a[1] * b[1]) for a, b in zip(ahead, behind, strict=True)]
        pairs = [[0.0, 0.0], [0.0, 0.0]]
        for i in range(len(page) - 1):
            mass = [[ahead[i][a] * step[a][b] * local[i + 1][b] * behind[i + 1][b] for b in (0, 1)] for a in (0, 1)]
            total = sum(map(sum, mass))
            for a in (0, 1):
                for b in (0, 1):
                    pairs[a][b] += mass[a][b] / total
        return chances, pairs


@functools.cache
def trained_field(count: int = TRAINING_PAGES) -> ChainField:
    """A field trained on ``count`` labelled pages."""
    return ChainField().fit(map(read_blocks, sample_pages(count)))


def main_text(html: str, field: ChainField) -> str:
    """The blocks labelled as main text, joined by newlines."""
    page = read_blocks(html)
    return "\n".join(text for (text, _, _), label in zip(page, field.decode(page), strict=True) if label)


def extract_text(pages: DataFrame, key: str, html: str) -> DataFrame:
    """``key`` and ``text``, the main text of each page; empty for a null or empty page or one without any."""
    field = trained_field()
    return per_text(keyed_text(pages, key, html), "text string", lambda: lambda page: (main_text(page, field),)).select(F.col("key").alias(key), "text")
