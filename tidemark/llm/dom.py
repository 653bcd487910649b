"""A light page tree: block elements, their text, and features of each element."""

from __future__ import annotations

import re
from html import unescape

import numpy as np

# A quote opens a value only after "=".  A tag that nothing ends reaches to the end of the page, so none is scanned twice.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|$)", re.S
)
_OPENING = re.compile(r"</?([a-zA-Z][^\s/>]*+)")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is never shown as text of the page.
HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "textarea", "select", "button", "object"}
VOID = {"br", "img", "input", "hr", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# An element of the first kind ends open elements of the second, up to the given containers.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"ul", "ol", "dl", "table", "body"}

# Words in class, id and role that tell what an element is for.
PURPOSES = {
    "menu": {"nav", "navigation", "navbar", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "tabs", "toolbar", "skip"},
    "page_end": {"header", "footer", "masthead", "banner", "copyright", "legal", "colophon", "top", "bottom", "contentinfo", "topbar", "logo"},
    "advert": {"ad", "ads", "adsense", "advert", "advertisement", "adslot", "sponsor", "sponsored", "promo", "promotion", "promoted", "outbrain", "taboola"},
    "side": {"sidebar", "aside", "widget", "widgets", "related", "recommended", "popular", "trending", "rail", "complementary", "tags", "more"},
    "notice": {"cookie", "cookies", "consent", "gdpr", "notice", "alert", "popup", "modal", "overlay", "newsletter", "subscribe", "signup", "paywall", "message", "dialog"},
    "comments": {"comment", "comments", "reply", "replies", "respond", "disqus", "discussion", "commentlist"},
    "share": {"share", "sharing", "social", "follow", "print", "login", "search", "form"},
    "article": {"article", "content", "post", "entry", "main", "story", "text", "body", "prose", "markdown", "page"},
}
# A name with one of these words first or last tells a state, such as "comments-open", and not what an element is for.
STATES = ({"has", "no", "with", "is"}, {"enabled", "disabled", "open", "closed", "on", "off", "free"})
_PURPOSE = {word: i for i, words in enumerate(PURPOSES.values()) for word in words}
TAGS = {tag: i for i, tag in enumerate(("nav", "header", "footer", "aside", "form", "article", "main", "p", "h", "li", "ul", "table", "div", "section"))}
_TAG_GROUP = {"ol": "ul", "dl": "ul", "dt": "li", "dd": "li", "td": "table", "th": "table", "tr": "table", **{f"h{i}": "h" for i in range(1, 7)}, "fieldset": "form", "menu": "nav", "blockquote": "p", "pre": "p", "figcaption": "p"}
# Elements that end a hidden one whose own end is missing.
BLOCKS = {*TAGS, *_TAG_GROUP, "body", "figure"} - {"h"}
FEATURES = 12 + 2 * len(TAGS) + 2 * len(PURPOSES)


class Page:
    """Elements in page order with their parents, and blocks of text with the element they lie in."""

    def __init__(self, html: str):
        self.tags, self.parents, self.purposes, self.attributes = ["body"], [-1], [0], [""]
        self.blocks: list[tuple[int, str]] = []
        self.linked: list[int] = []  # characters of each block inside links
        self._parse(html)

    def _parse(self, html: str) -> None:
        stack: list[tuple[str, int]] = [("body", 0)]
        buffer: list[str] = []
        links, at, skip = 0, 0, 0
        endless: set[str] = set()  # hidden elements without an end tag in the rest of the page

        def end_of_hidden(name: str) -> int:
            """Where a hidden element ends: at its end tag or, failing that, at the next block; code reaches to the end."""
            if name not in endless:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
                if end:
                    return end.end()
                endless.add(name)
            if name in ("script", "style"):
                return len(html)
            return next((m.start() for m in _OPENING.finditer(html, at) if m[1].lower() in BLOCKS), len(html))

        def flush() -> None:
            nonlocal links
            text = " ".join(unescape("".join(buffer)).split())
            if text:
                self.blocks.append((stack[-1][1], text))
                self.linked.append(min(links, len(text)))
            buffer.clear()
            links = 0

        def close(depth: int) -> None:
            if any(tag not in INLINE for tag, _ in stack[depth:]):
                flush()
            del stack[depth:]

        for m in _TOKEN.finditer(html):
            if m.start() < skip:
                continue
            if m.start() > at:
                buffer.append(html[at : m.start()])
                if any(tag == "a" for tag, _ in stack[-3:]):
                    links += m.start() - at
            at = m.end()
            name = m[2]
            if name is None:
                continue
            name = name.lower()
            if m[1]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                if depth:
                    close(depth)
            elif name in HIDDEN:
                if not m[3].endswith("/"):
                    skip = at = end_of_hidden(name)
                buffer.append(" ")
            elif name in VOID:
                buffer.append(" ")
                if name == "hr":
                    flush()
            elif name in INLINE:
                stack.append((name, stack[-1][1]))
            elif name not in ("html", "head", "body"):
                ends = CLOSES.get(name)
                for i in range(len(stack) - 1, 0, -1):
                    tag = stack[i][0]
                    if tag == "p" or ends and tag in ends:
                        close(i)
                        break
                    if tag not in INLINE and (not ends or tag in CONTAINERS):
                        break
                flush()
                self.tags.append(name)
                self.parents.append(stack[-1][1])
                self.attributes.append(m[3])
                self.purposes.append(self._purpose(m[3]) if m[3] else 0)
                stack.append((name, len(self.tags) - 1))
        if at < len(html):
            buffer.append(html[at:])
        flush()

    @staticmethod
    def _purpose(attributes: str) -> int:
        """Bits of the purposes that the class, id and role name."""
        bits = 0
        for names in _NAMES.findall(attributes):
            for name in "".join(names).split():
                words = [word.lower() for word in _PARTS.findall(name)]
                if len(words) > 1 and (words[0] in STATES[0] or words[-1] in STATES[1]):
                    continue
                for kind in filter(None.__ne__, map(_PURPOSE.get, words)):
                    bits |= 1 << kind
        return bits

    def features(self) -> np.ndarray:
        """One row for each element: density of its subtree, depth, siblings, tag and purposes, own and inherited."""
        n = len(self.tags)
        parents = np.array(self.parents)
        chars, links, stops, blocks, below = (np.zeros(n) for _ in range(5))
        for (element, text), linked in zip(self.blocks, self.linked):
            chars[element] += len(text)
            links[element] += linked
            stops[element] += text.count(".") + text.count(",")
            blocks[element] += 1
        own = chars.copy()
        for i in range(n - 1, 0, -1):
            p = parents[i]
            chars[p] += chars[i]
            links[p] += links[i]
            stops[p] += stops[i]
            blocks[p] += blocks[i]
            below[p] += below[i] + 1
        depth, purposes, tags = np.zeros(n), np.array(self.purposes), np.zeros(n, int)
        above, tags_above = np.zeros(n, int), np.zeros(n, int)
        children, place = np.zeros(n), np.zeros(n)
        for i, tag in enumerate(self.tags):
            kind = TAGS.get(_TAG_GROUP.get(tag, tag))
            tags[i] = 0 if kind is None else 1 << kind
            if i:
                p = parents[i]
                depth[i], place[i] = depth[p] + 1, children[p]
                children[p] += 1
                above[i], tags_above[i] = above[p] | purposes[p], tags_above[p] | tags[p]
        up = np.maximum(parents, 0)
        total = max(chars[0], 1.0)
        numbers = [
            np.log1p(chars), np.log1p(own), links / np.maximum(chars, 1), stops / np.maximum(chars, 1) * 100,
            chars / (below + 1), chars / total, depth, below, place, children[up],
            chars / np.maximum(chars[up], 1), chars / np.maximum(blocks, 1),
        ]
        bits = lambda values, count: (values[:, None] >> np.arange(count)) & 1
        return np.column_stack([*numbers, bits(tags, len(TAGS)), bits(tags_above, len(TAGS)), bits(purposes, len(PURPOSES)), bits(above, len(PURPOSES))]).astype(np.float32)
