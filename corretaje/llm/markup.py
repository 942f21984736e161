"""A lenient HTML parser that extracts block elements and their text blocks."""

import re
from collections import Counter
from enum import Enum, auto
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Tags grouped by their function in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    """article aside center dialog div fieldset footer form header main menu nav section table tbody td tfoot th thead
    tr""".split()
)
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_NOISE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)
# The open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dd", "dt"],
    "dd": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_IMPLIED_END_TAGS["tr"] = ["td", "th", "tr"]

# Keywords in class names, ids and roles, grouped by the element role they usually indicate.
_NOISE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus gdpr modal newsletter notice
    notices pager pagination popup promo recommended related replies reply respond responses share sharing signup social
    sponsor sponsored subscribe""".split()
)
_FRAME_WORDS = frozenset(
    "aside foot footer menu nav navbar navigation rail search side sidebar toolbar widget".split()
)
_HEADER_WORDS = frozenset("head header masthead topbar".split())
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
_LABEL_WORDS = _NOISE_WORDS | _FRAME_WORDS
# Ambiguous boilerplate keywords that can also be the subject of an article section.
_SUBJECT_WORDS = frozenset(
    """advertising alert complementary consent cookies copyright dialog discussion foot menu navigation rail recommended
    related responses search sharing side social""".split()
)
# Names with these prefixes describe the element's context or subject, not its role, e.g. "has-sidebar" or "tag-social".
_QUALIFIERS = frozenset("category has no tag with without".split())
# Numbers in grid classes such as "col-md-8" are widths, so they are stable across pages.
_GRID_CLASSES = (".col", ".grid", ".span")

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
         | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
         | [!?][^>]* (?:>|\Z)
         | (/?[a-z][^\s/>]*) ((?: [^>=]++ | =\s*"[^"]*" | =\s*'[^']*' | = )*+) (?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<![^\W_])\d+|\d{3,}")


class ElementRole(Enum):
    """The role inferred from an element's tag and attributes. NOISE is outside the main text; a FRAME may wrap it."""

    PLAIN = auto()
    CONTENT = auto()
    HEADER = auto()
    FRAME = auto()
    NOISE = auto()


class TagInfo(NamedTuple):
    """A parsed start tag. `subject` holds the words of its id, unless the element is otherwise clearly boilerplate."""

    classes: str = ""
    step: str = "body"
    role: ElementRole = ElementRole.PLAIN
    is_unseen: bool = False
    subject: frozenset[str] | None = None


class Element:
    """A block element. `step` is its selector (tag, classes and id), with page-specific numbers masked."""

    __slots__ = (
        "tag",
        "classes",
        "step",
        "role",
        "is_unseen",
        "subject",
        "parent",
        "links",
    )

    def __init__(self, tag: str, description: TagInfo, parent: "Element | None"):
        self.tag, self.parent, self.links = tag, parent, 0
        self.classes, self.step, self.role, self.is_unseen, self.subject = description

    def may_be_named_for_its_subject(self, heading: str) -> bool:
        """Return whether the element's name may describe its subject rather than mark it as boilerplate.

        True for `side-effects`, or for `ad-hoc-networks` under a matching heading; false for `sidebar` or `comments`.
        """
        if self.subject is None:
            return False
        is_anchor = self.subject - _LABEL_WORDS and self.subject <= _split_words(
            heading
        )
        return bool(is_anchor) or self.subject & _LABEL_WORDS <= _SUBJECT_WORDS


class TextBlock(NamedTuple):
    element: Element
    text: str
    linked: int


class _OpenTag(NamedTuple):
    """An entry in the stack of open tags, with the block element that its text belongs to."""

    tag: str
    element: Element
    is_link: bool
    is_muted: bool


def _split_words(name: str) -> frozenset[str]:
    return frozenset(word.lower() for word in _NAME_WORD_PATTERN.findall(name))


def _attribute_word_sets(
    attr_values: dict[str, str], *attributes: str
) -> list[frozenset[str]]:
    """Return the set of words for each name in the given attributes, skipping names that start with a qualifier."""
    names = (
        name
        for attribute in attributes
        for name in attr_values.get(attribute, "").split()
    )
    return [
        _split_words(name)
        for name in names
        if (prefix := _NAME_WORD_PATTERN.search(name))
        and prefix[0].lower() not in _QUALIFIERS
    ]


def _is_hidden_or_noise(tag: str, attr_values: dict[str, str]) -> bool:
    is_hidden = "hidden" in attr_values or attr_values.get("aria-hidden") == "true"
    return (
        tag in _NOISE_TAGS
        or is_hidden
        or bool(_HIDDEN_STYLE_PATTERN.search(attr_values.get("style", "")))
    )


def _subject_words(tag: str, attr_values: dict[str, str]) -> frozenset[str] | None:
    """Return the words of the id, or None if the tag or its other attributes mark the element as boilerplate.

    Classes and roles come from the page template, whereas an id is often generated from a heading.
    """
    word_sets = _attribute_word_sets(attr_values, "class", "role", "itemprop")
    is_boilerplate = any(
        words & _LABEL_WORDS - _SUBJECT_WORDS or words <= _LABEL_WORDS
        for words in word_sets
    )
    return (
        None
        if is_boilerplate or tag == "form"
        else _split_words(attr_values.get("id", ""))
    )


def _classify_role(tag: str, attr_values: dict[str, str]) -> ElementRole:
    # Ignore the id of a heading, since it is usually generated from the heading text.
    attr_names = (
        ("class", "role", "itemprop")
        if tag in HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    words = frozenset().union(*_attribute_word_sets(attr_values, *attr_names))
    if tag == "main":
        return ElementRole.CONTENT
    if words & _NOISE_WORDS:
        return ElementRole.NOISE
    if tag == "form" or words & _FRAME_WORDS:
        return ElementRole.FRAME
    if tag == "header" or words & _HEADER_WORDS and tag not in HEADING_TAGS:
        return ElementRole.HEADER
    return (
        ElementRole.CONTENT
        if tag == "article" or words & _CONTENT_WORDS
        else ElementRole.PLAIN
    )


@lru_cache(maxsize=4096)
def _parse_start_tag(tag: str, attributes: str) -> TagInfo:
    attr_values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = sorted(f".{name}" for name in attr_values.get("class", "").split())
    selectors = classes + [f"#{name}" for name in attr_values.get("id", "").split()]
    normalized = (
        (
            name
            if name.startswith(_GRID_CLASSES)
            else _SERIAL_NUMBER_PATTERN.sub("*", name)
        )
        for name in selectors
    )
    if _is_hidden_or_noise(tag, attr_values):
        return TagInfo(
            "".join(classes),
            tag + "".join(normalized),
            ElementRole.NOISE,
            is_unseen=True,
        )
    return TagInfo(
        "".join(classes),
        tag + "".join(normalized),
        _classify_role(tag, attr_values),
        subject=_subject_words(tag, attr_values),
    )


class Page:
    """A parsed page: its block `elements`, parents before children, and its non-empty text `blocks` in document order.

    Missing end tags are inferred and unmatched ones are ignored. A line break ends a text block.
    """

    def __init__(self, html: str):
        self.elements = [Element("body", TagInfo(), None)]
        self.blocks: list[TextBlock] = []
        self._open = [_OpenTag("body", self.elements[0], False, False)]
        self._open_tags = Counter()
        self._texts, self._linked = [], 0
        parts = _MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
            if tag and tag[0] == "/":
                self._end(tag[1:].lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        current = self._open[-1]
        if not current.is_muted:
            self._texts.append(text := unescape(text))
            self._linked += len(text) if current.is_link else 0

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    TextBlock(
                        self._open[-1].element, text, min(self._linked, len(text))
                    )
                )
            self._texts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and tag not in _BLOCK_TAGS
            and tag != "a"
        ):
            if tag in ("br", "hr"):
                self._end_block()
            return
        tag_info = _parse_start_tag(tag, attributes)
        if tag in _BLOCK_TAGS:
            self._end_block()
            for implied_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._open[-1].element.tag == implied_tag:
                    self._end(implied_tag)
            _, parent, is_link, is_hidden = self._open[-1]
            self.elements.append(element := Element(tag, tag_info, parent))
        else:
            _, element, is_link, is_hidden = self._open[-1]
            is_link = is_link or tag == "a"
            is_hidden = is_hidden or tag_info.is_unseen
            element.links += tag == "a"
        self._open.append(_OpenTag(tag, element, is_link, is_hidden))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        depth = len(self._open) - 1
        while self._open[depth].tag != tag:
            depth -= 1
        if tag in _BLOCK_TAGS:
            self._end_block()
        elif self._open[depth].element is not self._open[-1].element:
            # An inline end tag does not close the blocks that were opened inside it.
            self._open_tags[self._open.pop(depth).tag] -= 1
            return
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1
