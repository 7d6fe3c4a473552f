"""Labelled pages for training the extractor.

The pages are made up: each combines common ways to build an article with common
ways to build what stands around it. An element with ``data-main`` holds the main
text; one with ``data-rest`` inside it does not.
"""

from __future__ import annotations

import random

#: Elements that hold an article.
ARTICLES = ["article", "main", "main><article", 'div class="content"', 'div id="content"', 'div class="post-content"', 'div class="entry-content"',
            'div class="article-body"', 'section class="story"', 'div id="main"', 'div class="post"', 'div class="page-text"']
#: What stands before an article.
ABOVE = ["header", "nav", 'div class="header"', 'div id="header"', 'div class="menu"', 'ul class="nav"', 'div class="breadcrumbs"', 'div class="navbar"',
         'div class="cookie-notice"', 'div class="notice"', 'div class="banner"', 'div class="ad"', 'div class="advert"', 'form class="search"',
         "form", 'div role="navigation"', 'div class="alert"', 'div class="promo"', 'div id="cookie-consent"']
#: What stands after it or beside it.
BELOW = ["footer", "aside", 'div class="footer"', 'div id="footer"', 'div class="sidebar"', 'div id="sidebar"', 'section class="comments"', 'div id="comments"',
         'div class="comment"', 'ol class="comment-list"', 'div class="related"', 'div class="ad"', 'div class="sponsored"', 'div class="newsletter"',
         'form class="subscribe"', "form", 'div class="share"', 'div class="copyright"', 'div class="widget"', 'div class="social"', 'div class="advertisement"']
#: What may stand inside an article without belonging to it.
WITHIN = ['div class="ad"', "aside", 'div class="share"', 'section class="comments"', 'div class="comments"', 'div class="related"', "nav", "form", "footer",
          'div class="advert"', 'div class="newsletter"', 'div class="notice"']

#: An article's own header, which holds its headline.
HEADERS = ["header", 'header class="entry-header"', 'header class="post-header"', 'div class="article-header"']


def _words(rng: random.Random, low: int, high: int) -> str:
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))


def _sentences(rng: random.Random) -> str:
    return " ".join(_words(rng, 1, 18).capitalize() + "." for _ in range(rng.choice([1, 1, 2, 4])))


def _element(name: str, body: str, mark: str = "") -> str:
    opened = name.replace("><", "> <").split("> <")
    first = f"<{opened[0]}{mark}>" + "".join(f"<{o}>" for o in opened[1:])
    return first + body + "".join(f"</{o.split()[0]}>" for o in reversed(opened))


def _around(rng: random.Random, name: str) -> str:
    if name == "form" or name.startswith("form"):
        return f"<label>{_words(rng, 1, 3)}</label><input name=q><button>{_words(rng, 1, 2)}</button>"
    kind = rng.randrange(4)
    if kind == 0 or "nav" in name or "menu" in name:
        return "<ul>" + "".join(f'<li><a href="/">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 7))) + "</ul>"
    if kind == 1:
        return f"<h3>{_words(rng, 1, 4)}</h3><p>{_sentences(rng)}</p>"
    return f"<p>{_sentences(rng)}</p>" if kind == 2 else _sentences(rng)


def sample_page(rng: random.Random) -> str:
    """One made-up page."""
    inner = [f"<h1>{_words(rng, 1, 10)}</h1>"] if rng.random() < 0.8 else []
    if inner and rng.random() < 0.3:
        inner = [_element(rng.choice(HEADERS), inner[0])]
    for _ in range(rng.randint(1, 9)):
        text = _sentences(rng)
        form = rng.randrange(12)
        inner.append({0: f"<h2>{text}</h2>", 1: f"<ul><li>{text}</li><li>{_words(rng, 1, 9)}</li></ul>", 2: f"<blockquote>{text}</blockquote>",
                      3: f"<p><b>{text}</b></p>", 4: f'<p><a href="/">{_words(rng, 1, 4)}</a></p>', 5: f"<div>{text}</div>"}.get(form, f"<p>{text}</p>"))
        if rng.random() < 0.12:
            name = rng.choice(WITHIN)
            inner.append(_element(name, _around(rng, name), " data-rest"))
    parts = [_element(n, _around(rng, n)) for n in rng.sample(ABOVE, rng.randint(0, 4))]
    parts.append(_element(rng.choice(ARTICLES), "".join(inner), " data-main"))
    parts += [_element(n, _around(rng, n)) for n in rng.sample(BELOW, rng.randint(0, 5))]
    body = "".join(parts)
    if rng.random() < 0.4:
        body = f'<div class="{rng.choice(["wrapper", "container", "page", "site"])}">{body}</div>'
    return f"<html><head><title>{_words(rng, 1, 5)}</title></head><body>{body}</body></html>"


def sample_pages(count: int, seed: int = 11) -> list[str]:
    """``count`` made-up pages, the same for the same seed."""
    rng = random.Random(seed)
    return [sample_page(rng) for _ in range(count)]
