"""Main text of web pages, with boosted trees over page elements.

The trees judge each element by its text density, links, depth, siblings, tag
and the words in its attributes.  Decoding then picks the likeliest labelling
of the whole tree in which everything below a dropped element is dropped too,
so that no choice contradicts one further up.

The trees learn from pages composed for this purpose: layouts with known
parts, drawn at random from the ways in which sites commonly mark up articles,
menus, notices, adverts, comments and the rest.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import DataFrame

from tidemark.llm.batches import map_batches, texts
from tidemark.llm.boosting import BoostedTrees
from tidemark.llm.dom import Page

TRAINING_PAGES = 800
_MARK = "data-dropped"

# Elements around an article: tag, names for class or id, and what they hold.
AROUND = [
    (("nav", "div", "ul"), ("nav", "menu", "main-menu", "breadcrumb", "pagination", "navbar", ""), "links"),
    (("header", "div"), ("header", "site-header", "masthead", "top-bar", "logo", ""), "links short"),
    (("footer", "div"), ("footer", "site-footer", "copyright", "legal", "colophon", ""), "links short long"),
    (("aside", "div", "section"), ("sidebar", "widget", "related-posts", "popular", "right-rail", ""), "links short long"),
    (("div", "section"), ("cookie-notice", "consent", "newsletter", "popup", "alert", "subscribe", "notice"), "short long"),
    (("div", "aside", "section"), ("ad", "ads", "advert", "ad-slot", "sponsored", "promo", "advertisement"), "short long"),
    (("div", "section", "ol"), ("comments", "comment-list", "replies", "discussion", "respond", "reader-comments"), "long paragraphs"),
    (("form", "div"), ("search-form", "login", "signup", "contact-form", "share", "social-share"), "short links"),
]
ARTICLES = [
    ("article", ""), ("main", ""), ("article", "post"), ("div", "content"), ("div", "post-content"), ("div", "entry"),
    ("div", "article-body"), ("section", "story"), ("div", "main"), ("div", ""), ("section", ""),
]


def _words(rng: random.Random, low: int, high: int) -> str:
    """Invented text: only its length and punctuation matter for training."""
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
    return ", ".join(" ".join(words[i : i + 9]) for i in range(0, len(words), 9)) + rng.choice((".", ".", ""))


def compose_page(rng: random.Random) -> str:
    """A page with a known layout; elements that are not part of the article carry a mark."""

    longest, count = rng.choice(((8, 2), (25, 4), (60, 10), (120, 14)))

    def element(tag: str, name: str, inside: str, mark: str = "") -> str:
        key = rng.choice(("class", "id"))
        return f"<{tag}{f' {key}="{name}"' if name else ''}{mark}>{inside}</{tag}>"

    def fill(kind: str) -> str:
        if kind == "links":
            return "<ul>" + "".join(f'<li><a href="/">{_words(rng, 1, 4)}</a></li>' for _ in range(rng.randint(2, 9))) + "</ul>"
        if kind == "short":
            return _words(rng, 1, 12)
        if kind == "long":
            return f"<p>{_words(rng, 10, 50)}</p>" if rng.random() < 0.6 else _words(rng, 10, 50)
        return "".join(f"<div><p>{_words(rng, 3, 60)}</p></div>" for _ in range(rng.randint(1, 5)))

    def around(kinds: list) -> str:
        tags, names, inside = rng.choice(kinds)
        tag = rng.choice(tags)
        name = rng.choice(names) if tag in ("nav", "header", "footer", "aside", "form") else rng.choice([n for n in names if n])
        return element(tag, name, fill(rng.choice(inside.split())), f" {_MARK}")

    def block() -> str:
        kind = rng.random()
        if kind < 0.75:
            return f"<p>{_words(rng, 1, longest)}</p>"
        if kind < 0.82:
            return f"<h2>{_words(rng, 1, 8)}</h2>"
        if kind < 0.88:
            return "<ul>" + "".join(f"<li>{_words(rng, 1, 25)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>"
        if kind < 0.92:
            return f"<blockquote><p>{_words(rng, 5, 40)}</p></blockquote>"
        if kind < 0.96:
            return "<table>" + "".join(f"<tr><td>{_words(rng, 1, 4)}</td><td>{_words(rng, 1, 4)}</td></tr>" for _ in range(3)) + "</table>"
        return f"<div>{_words(rng, 5, 60)}</div>"

    tag, name = rng.choice(ARTICLES)
    blocks = [f"<h1>{_words(rng, 1, 14)}</h1>"] * (rng.random() < 0.85) + [block() for _ in range(rng.randint(1, count))]
    for _ in range(rng.choice((0, 0, 1, 2))):
        blocks.insert(rng.randint(0, len(blocks)), around(AROUND[3:]))
    article = element(tag, name, "".join(blocks))
    if rng.random() < 0.4:
        article = element("div", rng.choice(("wrapper", "container", "page", "content", "")), article + around(AROUND[3:]))
    before = [around(AROUND) for _ in range(rng.randint(0, 4))]
    after = [around(AROUND) for _ in range(rng.randint(0, 4))]
    return f"<html><body>{''.join(before)}{article}{''.join(after)}</body></html>"


def fit_elements(pages: int = TRAINING_PAGES, seed: int = 11) -> BoostedTrees:
    """Fit the trees on composed pages; 1 stands for an element of the article."""
    rng, features, labels = random.Random(seed), [], []
    for _ in range(pages):
        page = Page(compose_page(rng))
        dropped = np.zeros(len(page.tags), bool)
        for i, attributes in enumerate(page.attributes):
            dropped[i] = _MARK in attributes or (i > 0 and dropped[page.parents[i]])
        features.append(page.features())
        labels.append(~dropped)
    return BoostedTrees().fit(np.concatenate(features), np.concatenate(labels).astype(float))


def decode(parents: list[int], margins: np.ndarray) -> np.ndarray:
    """Which elements to keep: the likeliest choice in which a dropped element keeps nothing below it.

    ``margins`` are log-odds of keeping.  Against dropping everything, a kept
    element gains its margin; a subtree is dropped if its best gain is negative.
    """
    gain = np.clip(margins, -8, 8).astype(float)
    for i in range(len(parents) - 1, 0, -1):
        gain[parents[i]] += max(gain[i], 0.0)
    kept = np.zeros(len(parents), bool)
    kept[0] = True
    for i in range(1, len(parents)):
        kept[i] = kept[parents[i]] and gain[i] > 0
    return kept


def extract_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Blocks of the article are joined in page order by an empty line.  White
    space inside a block becomes one space and character references are
    decoded.  A null or empty page, or one without an article, has an empty
    text.  Rows that share an id are extracted one by one.
    """
    trees = pages.sparkSession.sparkContext.broadcast(model)

    def extract():
        def of_batch(batch):
            html, found = texts(batch.column("html")), []
            for start in range(0, len(html), 500):
                parsed = [Page(h) for h in html[start : start + 500]]
                margins = trees.value.margin(np.concatenate([p.features() for p in parsed]))
                ends = np.cumsum([len(p.tags) for p in parsed])[:-1]
                for page, own in zip(parsed, np.split(margins, ends)):
                    kept = decode(page.parents, own)
                    found.append("\n\n".join(text for element, text in page.blocks if kept[element]))
            return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": found, "n_chars": [len(t) for t in found]}

        return of_batch

    return map_batches(
        pages.select("page_id", "url", "html"), "page_id long, url string, text string, n_chars long", extract
    )
