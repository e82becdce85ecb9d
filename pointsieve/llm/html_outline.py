"""Lenient parsing of an HTML page into text blocks and hashed element subtrees."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Matches comments, raw text elements, tags and declarations, without backtracking.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1[^>]*+>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<[!?][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Standard HTML elements, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav search".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article body center div html main section td".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | set(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup".split()
    )
    | set("legend li ol p pre summary table tbody tfoot th thead tr ul".split())
)
_NON_BOILERPLATE_TAGS = _HEADING_TAGS | {"main"}
_TABLE_TAGS = set("caption tbody td tfoot th thead tr".split())
_SECTIONING_TAGS = ("article", "main", "section")

# Tolerance in characters, so that a word or two outside a declared article does not disqualify it.
_STRAY_CHARS = 10

# Maps a start tag to the open elements it implicitly closes within the enclosing list or table.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in role, class and id attributes that commonly indicate boilerplate.
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr
    header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply search share sidebar social sponsor sponsored subscribe
    toolbar topbar""".split()
)
# Neutral words that only describe an element's position or structure.
_LAYOUT_WORDS = set(
    """area articles bar block bottom box button buttons container form global icons inline inner
    item items left link links list main mobile outer page panel post posts primary reader right
    secondary section signup site slot stories thread top unit user widget wrap wrapper""".split()
)


class Article(NamedTuple):
    """A page's main text ``blocks``, and the index range of its ``body`` among all page blocks."""

    blocks: list[str]
    body: range


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    role: str
    parent: "_Element | None"
    first: int
    path: int
    end: int = 0
    holds_article: bool = False
    holds_title: bool = False
    holds_heading: bool = False
    content: list[str] = field(default_factory=list)


class PageOutline:
    """A parsed page: its visible text ``blocks`` in order, its ``subtrees`` and element roles.

    Each subtree is a tuple of the hash of a block element's tag path and content, and the start and
    end indices of the blocks it contains.
    """

    def __init__(self, html: str) -> None:
        self.blocks: list[str] = []
        self.subtrees: list[tuple[int, int, int]] = []
        self._root = self._current = _Element("", "", None, 0, 0)
        self._open, self._closed = Counter(), []
        self._enclosing, self._containers = [self._root], [self._root]
        self._pending = []
        self._link_chars = 0
        self._unseen = 0
        # Per block: its tag, its container element, and its non-link character count.
        self._tags = []
        self._homes = []
        self._unlinked = []
        self._read(html)
        boilerplate = (e for e in self._closed if e.role == "chrome")
        self._marked = [
            (e.first, e.end) for e in boilerplate if not self._wraps_article(e)
        ]

    @property
    def identity(self) -> int:
        """A hash of the text not marked as boilerplate, used to identify duplicate pages."""
        content = (
            text
            for text, is_marked in zip(self.blocks, self.covered(self._marked))
            if not is_marked
        )
        return xxh3_64_intdigest("\n".join(content).encode()) >> 1

    def article(self, template_ranges: Iterable[Sequence[int]] = ()) -> Article:
        """Extract the article, excluding ``template_ranges`` and blocks marked as boilerplate.

        An element is excluded by its tag, its role or a full name match such as ``comment-list``,
        unless it wraps the article. A boilerplate word within a longer name is only a hint and
        requires a second signal. Extraction is restricted to an ``<article>`` or ``<main>`` element
        only if that contains the title or most of the remaining text.
        """
        excluded = self.covered([*template_ranges, *self._marked])
        prose_chars = [
            0 if is_excluded else chars
            for chars, is_excluded in zip(self._unlinked, excluded)
        ]
        declared = self._declared_article(excluded, prose_chars)
        body = (
            range(declared[0], declared[-1] + 1)
            if declared
            else self._densest_container(prose_chars)
        )

        excluded_by_hint = self._inside(
            e for e in self._closed if e.role == "hinted" and self._is_off(e, body)
        )
        candidates = declared or self._without_menus(body, prose_chars)
        return Article(
            [
                self.blocks[i]
                for i in candidates
                if not excluded[i] and not excluded_by_hint[i]
            ],
            body,
        )

    def covered(self, ranges: Iterable[Sequence[int]]) -> list[bool]:
        """Return a mask of the blocks that fall in any of the half-open ``ranges``."""
        deltas = [0] * (len(self.blocks) + 1)
        for start, end in ranges:
            deltas[start] += 1
            deltas[end] -= 1
        return [depth > 0 for depth in accumulate(deltas[:-1])]

    def _read(self, html: str) -> None:
        position = 0
        for match in _MARKUP.finditer(html):
            if match.start() > position:
                self._text(html[position : match.start()])
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if tag and closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._text(html[position:])
        while self._current is not self._root:
            self._pop()
        self._flush()
        self._root.end = len(self.blocks)
        self._chars_before = list(accumulate(map(len, self.blocks), initial=0))
        self._unlinked_before = list(accumulate(self._unlinked, initial=0))

    def _text(self, text: str) -> None:
        if not self._unseen:
            self._pending.append(text := unescape(text))
            self._link_chars += len(text.strip()) if self._open["a"] else 0

    def _flush(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            self.blocks.append(text)
            self._enclosing[-1].content.append(text)
            self._tags.append(self._enclosing[-1].tag)
            self._homes.append(self._containers[-1])
            self._unlinked.append(max(len(text) - self._link_chars, 0))
        self._pending, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._flush()
            return
        if tag in _BLOCK_TAGS:
            self._flush()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self._enclosing[-1].tag
            ) == "p" or open_tag in tags_to_close:
                self._end(open_tag)
        elif attributes.endswith("/") and tag != "a":
            return
        role = _classify_element(tag, attributes)
        if tag == "header" and any(
            self._open[ancestor] for ancestor in _SECTIONING_TAGS
        ):
            role = "hinted"
        path_hash = xxh3_64_intdigest(tag.encode(), self._current.path)
        self._current = element = _Element(
            tag, role, self._current, len(self.blocks), path_hash
        )
        self._open[tag] += 1
        self._unseen += role == "unseen"
        element.holds_title, element.holds_heading = tag == "h1", tag in _HEADING_TAGS
        element.holds_article = (
            role == "main" or tag == "h1" and self._open["article"] > 0
        )
        if tag in _BLOCK_TAGS:
            self._enclosing.append(element)
        if tag in _CONTAINER_TAGS:
            self._containers.append(element)

    def _end(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._enclosing[-1].tag in _HEADING_TAGS:
            tag = self._enclosing[-1].tag
        if self._open[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._flush()

    def _pop(self) -> str:
        element = self._current
        if element.tag in _BLOCK_TAGS:
            self._flush()
            self._enclosing.pop()
            element.end = len(self.blocks)
            if element.content:
                digest = (
                    xxh3_64_intdigest("\n".join(element.content).encode(), element.path)
                    >> 1
                )
                self._enclosing[-1].content.append(f"\t{digest}")
                self.subtrees.append((digest, element.first, element.end))
                self._closed.append(element)
        if element.tag in _CONTAINER_TAGS:
            self._containers.pop()
        self._current = element.parent
        self._current.holds_article |= element.holds_article
        self._current.holds_title |= element.holds_title
        self._current.holds_heading |= element.holds_heading
        self._open[element.tag] -= 1
        self._unseen -= element.role == "unseen"
        return element.tag

    def _chars(self, element: _Element) -> int:
        return self._chars_before[element.end] - self._chars_before[element.first]

    def _wraps_article(self, element: _Element) -> bool:
        has_most_text = 2 * self._chars(element) > self._chars(self._root)
        is_generic_container = element.tag in ("div", "form", "section")
        return (
            element.holds_article
            or element.holds_title
            and has_most_text
            and is_generic_container
        )

    def _is_off(self, element: _Element, body: range) -> bool:
        """Check if an element has no heading and is mostly links or a div outside the body."""
        non_link_chars = (
            self._unlinked_before[element.end] - self._unlinked_before[element.first]
        )
        is_outside_body = element.end <= body.start or element.first >= body.stop
        is_outside_div = is_outside_body and element.tag == "div"
        return not element.holds_heading and (
            is_outside_div or 2 * non_link_chars < self._chars(element)
        )

    def _declared_article(
        self, excluded: list[bool], prose_chars: list[int]
    ) -> list[int]:
        """Return the block indices of the ``article`` elements, falling back to ``main``.

        The elements must contain every title or most of the text. If they have no title of their
        own, the nearest preceding one is included.
        """
        titles = [
            i for i, tag in enumerate(self._tags) if tag == "h1" and prose_chars[i]
        ]
        for role in ("article", "main"):
            inside = self._inside(e for e in self._closed if role in (e.tag, e.role))
            indices = [
                i for i, is_inside in enumerate(inside) if is_inside and not excluded[i]
            ]
            inner_titles = [i for i in titles if inside[i]]
            has_most_text = 2 * sum(
                prose_chars[i] for i in indices
            ) + _STRAY_CHARS >= sum(prose_chars)
            if indices and (has_most_text or titles and inner_titles == titles):
                return (
                    indices
                    if inner_titles
                    else [i for i in titles if i < indices[0]][-1:] + indices
                )
        return []

    def _densest_container(self, prose_chars: list[int]) -> range:
        """Return the block range of the container with the most direct text (the first on ties)."""
        totals = Counter()
        for container, chars in zip(self._homes, prose_chars):
            totals[container] += chars
        densest = max(totals, key=totals.get, default=self._root)
        while densest.tag == "section":
            densest = densest.parent
        return range(densest.first, densest.end)

    def _without_menus(self, body: range, prose_chars: list[int]) -> list[int]:
        """Drop link-heavy blocks, except body paragraphs, headings and those between body prose."""
        is_prose = [
            2 * chars >= len(text) for chars, text in zip(prose_chars, self.blocks)
        ]
        prose_indices = [i for i in body if is_prose[i]]
        prose_span = (
            range(prose_indices[0], prose_indices[-1]) if prose_indices else range(0)
        )
        paragraphs = {
            i for i in body if self._tags[i] == "p" or self._tags[i] in _HEADING_TAGS
        }
        return [
            i
            for i, keep in enumerate(is_prose)
            if keep or i in prose_span or i in paragraphs
        ]

    def _inside(self, elements: Iterable[_Element]) -> list[bool]:
        return self.covered((element.first, element.end) for element in elements)


def _classify_element(tag: str, attributes: str) -> str:
    """Return the element's role, or an empty string if it has none.

    The roles are ``unseen`` (hidden), ``chrome`` (boilerplate), ``hinted`` (possible boilerplate),
    ``article`` and ``main``.
    """
    role = (
        "unseen"
        if tag in _HIDDEN_TAGS
        else "chrome" if tag in _BOILERPLATE_TAGS else ""
    )
    if attributes and not role and tag not in ("html", "body"):
        attrs = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes.lower())
        }
        if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        ):
            return "unseen"
        if attrs.get("role") in ("article", "main"):
            return attrs["role"]
        names = " ".join(attrs.get(name, "") for name in ("role", "class", "id"))
        names = (set(re.findall("[a-z]+", name)) for name in names.split())
        matches = [
            words - _LAYOUT_WORDS for words in names if words & _BOILERPLATE_WORDS
        ]
        if matches and tag in _BLOCK_TAGS and tag not in _NON_BOILERPLATE_TAGS:
            is_full_match = any(words <= _BOILERPLATE_WORDS for words in matches)
            return "chrome" if is_full_match and tag not in _TABLE_TAGS else "hinted"
    return tag if tag in ("article", "main") else role
