"""Reduce a page's HTML to its layout elements and its blocks of visible text.

Like a browser, this forgives unclosed and stray tags. It takes linear time and no recursion.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Elements that lay a page out, and those that only divide the text of such an element.
_LAYOUT_TAGS = set(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav "
    "ol section table ul".split()
)
_PROSE_TAGS = set(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup legend li p pre summary "
    "tbody td tfoot th thead tr".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | _PROSE_TAGS
_VOID_TAGS = set(
    "area base body col embed head html img input link meta source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Open elements that a start tag ends, besides a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and words in a role, class or id, by which authors mark what surrounds an article.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus footer menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
_HEADER_WORDS = {"header", "masthead", "topbar"}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
        | [!?][^>]*>?
        | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Classes that say what an element has or is about, not what it is.
_QUALIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with)-\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
HIDDEN = "hidden"


@dataclass(slots=True)
class Element:
    """A layout element. Those with one `key` stand at the same place in pages of one site."""

    key: int
    parent: int | None
    role: str | None = None
    children: Counter = field(default_factory=Counter)


class Block(NamedTuple):
    """A run of text between block boundaries, and the number of the element that holds it."""

    element: int
    text: str
    link_chars: int
    is_title: bool


class _OpenTag(NamedTuple):
    tag: str
    block_tag: str
    element: int
    is_link: bool = False
    is_title: bool = False
    is_hidden: bool = False


def parse_attributes(source: str) -> dict[str, str]:
    """The attributes in the text after a tag's name. Of repeated ones, the first counts."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


def short_hash(text: str, seed: int = 0) -> int:
    """A hash that fits a bigint."""
    return xxh64_intdigest(text.encode(), seed) >> 1


class Page:
    """The `elements` of a page, parents first from the root, and its `blocks` in page order."""

    def __init__(self, html: str, site: int):
        self.elements = [Element(site, None)]
        self.blocks = []
        self._open = [_OpenTag("", "", 0)]
        self._open_tags = Counter()
        self._parts, self._link_chars = [], 0
        done = 0
        for found in _MARKUP.finditer(html):
            if found.start() > done:
                self._add_text(html[done : found.start()])
            done = found.end()
            _, slash, tag, source = found.groups()
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), source)
        self._add_text(html[done:])
        self._end_block()

    def _add_text(self, source: str) -> None:
        if not self._open[-1].is_hidden:
            self._parts.append(unescape(source))
            if self._open[-1].is_link:
                self._link_chars += len(self._parts[-1].strip())

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                inside = self._open[-1]
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(
                    Block(inside.element, text, link_chars, inside.is_title)
                )
            self._parts, self._link_chars = [], 0

    def _start(self, tag: str, source: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if (
            tag in _VOID_TAGS
            or tag in ("br", "hr")
            or tag in _HIDDEN_TAGS
            and source.endswith("/")
        ):
            return
        if tag == "a":
            self._end(tag)
        while tag in _BLOCK_TAGS and self._open[-1].block_tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._end(self._open[-1].block_tag)
        label, role = _classify_tag(tag, source)
        outer = self._open[-1]
        element = outer.element
        if tag in _LAYOUT_TAGS or tag in _PROSE_TAGS and (role or label != tag):
            element = self._add_element(element, label, role, by_position=label == tag)
        self._open.append(
            _OpenTag(
                tag,
                tag if tag in _BLOCK_TAGS else outer.block_tag,
                element,
                outer.is_link or tag == "a" and "href" in source.lower(),
                outer.is_title or tag == "h1",
                outer.is_hidden
                or role == HIDDEN
                or role == FURNITURE
                and tag not in _BLOCK_TAGS,
            )
        )
        self._open_tags[tag] += 1

    def _add_element(
        self, parent: int, label: str, role: str | None, by_position: bool
    ) -> int:
        """Like-named siblings share a key; nameless ones are told apart by their position."""
        above = self.elements[parent]
        above.children[label] += 1
        step = f"{label}[{above.children[label]}]" if by_position else label
        self.elements.append(Element(short_hash(step, above.key), parent, role))
        return len(self.elements) - 1

    def _end(self, tag: str) -> None:
        if tag in ("p", "br"):
            self._end_block()
        if not self._open_tags[tag]:
            return
        while True:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            ended = self._open.pop().tag
            self._open_tags[ended] -= 1
            if ended == tag:
                return


def _classify_tag(tag: str, source: str) -> tuple[str, str | None]:
    """A start tag's label, made of its name and the words of its class and id, and its role."""
    return (
        _classify_tag_cached(tag, source)
        if len(source) < 200
        else _classify_tag_uncached(tag, source)
    )


def _classify_tag_uncached(tag: str, source: str) -> tuple[str, str | None]:
    values = parse_attributes(source)
    names = " ".join(values.get(name, "") for name in ("role", "class", "id"))
    words = {word.lower() for word in _NAME_WORD.findall(_QUALIFIER.sub("", names))}
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in values
        or _HIDDEN_STYLE.search(values.get("style", ""))
    ):
        role = HIDDEN
    elif tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS and tag != "main":
        role = FURNITURE
    elif (tag == "header" or words & _HEADER_WORDS) and not words & _ARTICLE_WORDS:
        role = HEADER
    elif ARTICLE in (tag, values.get("role")):
        role = ARTICLE
    else:
        role = MAIN if MAIN in (tag, values.get("role")) else None
    return ".".join([tag, *sorted(words)]), role


_classify_tag_cached = lru_cache(maxsize=10_000)(_classify_tag_uncached)
