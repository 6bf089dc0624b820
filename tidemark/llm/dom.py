"""Text blocks of a web page, each with the container that holds it, from html as it is found on the web."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

# Comments, declarations, elements that hold raw text, tags, and a tag cut off by the end of the page.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe|noembed|noframes|xmp)(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)[^>]*+>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:"[^"]*+"|'[^']*+'|[^'">])*+|[^>]*+)>"""
    r"|</?[a-z][^>]*+\Z", re.S | re.I)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

CONTAINERS = frozenset("html body div section article main nav header footer aside form figure table dialog".split())
BLOCKS = CONTAINERS | frozenset(
    "address blockquote br center dd details dl dt fieldset figcaption h1 h2 h3 h4 h5 h6 head hgroup hr li menu ol p "
    "pre search summary tbody td tfoot th thead tr ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What an element that starts closes, and where the search for it ends.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
           "option": ({"option"}, {"select"})}

# Elements, and words of class, id and role, that mark what isn't part of a page's article.
BESIDE = frozenset("head nav menu aside footer form fieldset button select label dialog noscript template svg object "
                   "canvas audio video".split())
BESIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies dialog disqus footer gdpr menu modal nav navbar navigation newsletter notice notices notification overlay "
    "pager pagination popup promo promotion related reply replies share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split())
_COMMENT_WORDS = frozenset("comment comments reply replies".split())
_HEADER_WORDS = frozenset("header masthead".split())

# Containers nested deeper belong to the one at this depth; of more alike siblings the last one stands for the rest.
_DEEPEST, _ALIKE = 100, 8


class Container:
    """An element that lays a page out, with its own text and the containers in it."""

    __slots__ = ("label", "inner", "blocks", "counts", "depth")

    def __init__(self, label: str, depth: int):
        self.label, self.inner, self.blocks, self.counts, self.depth = label, [], [], Counter(), depth

    def open(self, label: str) -> Container:
        if self.depth == _DEEPEST:
            return self
        if self.counts[label] == _ALIKE:
            return next(c for c in reversed(self.inner) if c.label == label)
        self.counts[label] += 1
        self.inner.append(Container(label, self.depth + 1))
        return self.inner[-1]


class Page:
    """A page's containers and its text blocks in order.

    ``blocks`` holds ``(text, mark)``: mark 2 inside an article, 1 inside the page's main element, else 0.  Text beside
    the article (menus, footers, adverts, forms, comments and the like, by their element or name) is left out.
    """

    def __init__(self, html: str):
        self.root, self.blocks = Container("", 0), []
        self._words, self._open = [], Counter()
        # Open elements: tag, container, whether it lies beside the article, mark.
        self._stack = [("", self.root, False, 0)]
        at = 0
        for found in _MARKUP.finditer(html):
            self._text(html[at:found.start()])
            at = found.end()
            if found["tag"]:
                (self._end if found["end"] else self._start)(found["tag"].lower(), found["attributes"])
        self._text(html[at:])
        self._break()

    def _text(self, text: str) -> None:
        if text and not self._stack[-1][2]:
            self._words.append(unescape(text) if "&" in text else text)

    def _break(self) -> None:
        text = " ".join("".join(self._words).split())
        self._words.clear()
        if text:
            _, container, _, mark = self._stack[-1]
            container.blocks.append(len(self.blocks))
            self.blocks.append((text, mark))

    def _close(self, tags: set[str], stop: set[str] | frozenset[str]) -> None:
        """Close the nearest open element of ``tags``, and all in it, unless one of ``stop`` lies between."""
        if not any(self._open[t] for t in tags):
            return
        at = len(self._stack) - 1
        while at and self._stack[at][0] not in tags:
            if self._stack[at][0] in stop:
                return
            at -= 1
        if at:
            for tag, *_ in self._stack[at:]:
                self._open[tag] -= 1
            del self._stack[at:]

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._break()
            if tag != "br":
                self._close({"p"}, CONTAINERS)
        if tag in _CLOSES:
            self._close(*_CLOSES[tag])
        if tag in EMPTY:
            return
        _, container, beside, mark = self._stack[-1]
        names = {k.lower(): v.strip("\"'").lower() for k, v in _NAMES.findall(attributes)} if "=" in attributes else {}
        if tag in CONTAINERS:
            container = container.open(re.sub(r"\d+", "", f"{tag} {names.get('class', '')}").strip())
        if not beside:
            mark, beside = _judge(tag, names, mark)
        self._stack.append((tag, container, beside, mark))
        self._open[tag] += 1

    def _end(self, tag: str, _: str) -> None:
        if tag in BLOCKS:
            self._break()
        self._close({tag}, frozenset() if tag in CONTAINERS else CONTAINERS if tag in BLOCKS else BLOCKS)


def _judge(tag: str, names: dict[str, str], mark: int) -> tuple[int, bool]:
    """An element's mark, given its parent's, and whether it lies beside the article."""
    called = {word for name in ("class", "id", "role") for part in names.get(name, "").split()
              if not part.startswith(("has-", "no-", "with-")) for word in re.findall("[a-z]+", part)}
    if tag == "article" or names.get("itemprop") == "articlebody":
        return 2, bool(called & _COMMENT_WORDS)
    if tag == "main" or names.get("role") == "main":
        return max(mark, 1), False
    if tag in ("html", "body"):
        return mark, False
    header = not mark and (tag == "header" or bool(called & _HEADER_WORDS))
    return mark, header or tag in BESIDE or bool(called & BESIDE_WORDS)
