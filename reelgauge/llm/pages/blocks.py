"""Segmentation of an HTML page into leaf text blocks, each with its path of ancestor elements."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Page zones inferred from markup. Only tags and ARIA roles can mark boilerplate (``FURNITURE``).
UNMARKED, MAIN, ARTICLE, HEADER, FURNITURE = ZONES = range(5)

BLOCK_TAGS = """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table td th tr ul""".split()
_BLOCK_TAGS = frozenset(BLOCK_TAGS)
CONTAINERS = frozenset(
    ["", *"article aside div footer form header main nav section td".split()]
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Words in class names and ids that suggest boilerplate. The first set rarely means anything else;
# the second could equally be an article's topic. Hints are only labeller features, not filters.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts aside banner breadcrumb breadcrumbs comment
    comments disqus feedback footer gdpr header login masthead modal nav navbar pager pagination
    popup promo replies reply respond sidebar signup sponsored subscribe toolbar topbar
    widget""".split()
)
AMBIGUOUS_HINT_WORDS = frozenset(
    """advertising alert consent cookie cookies copyright dialog disclaimer discussion foot form
    menu navigation newsletter notice recommended related search share side social sponsor
    tags""".split()
)
HINT_WORDS = BOILERPLATE_WORDS | AMBIGUOUS_HINT_WORDS
_CONTENT_WORDS = {
    ARTICLE: frozenset(["article", "entry", "post", "story"]),
    MAIN: frozenset(["content", "main"]),
}
# Matches these words with a position prefix or layout suffix, as in "mainnav" and "commentlist".
_COMPOUND_NAME = re.compile(
    "(?:bottom|global|left|main|page|primary|reader|right|site|sub|top|user)?"
    f"({'|'.join(sorted(HINT_WORDS.union(*_CONTENT_WORDS.values())))})"
    "(?:area|bar|block|body|box|container|links|list|section|slot|unit|wrap|wrapper)?"
)
_BOILERPLATE_TAGS = frozenset(["aside", "dialog", "footer", "menu", "nav"])
# Maps each ARIA role to the element that has that role implicitly.
_ROLE_TO_TAG = {
    "banner": "header",
    "complementary": "aside",
    "contentinfo": "footer",
    "dialog": "dialog",
    "navigation": "nav",
}
_TRUNCATED_TAG = re.compile(r"</?[a-zA-Z][^>]*\Z")
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, repr=False)
class Element:
    """A DOM element. ``tag`` is its effective tag and ``end_tag`` is the source tag that closes it.

    ``is_anchor`` is true if it has an id but no class, as link targets do. ``suspect`` is the
    nearest ancestor, or the element itself, that is a form or has a name suggesting boilerplate.
    """

    tag: str
    end_tag: str = ""
    parent: "Element | None" = None
    names: tuple[str, ...] = ()
    depth: int = 0
    unread: bool = False
    role: str | None = None
    is_anchor: bool = False
    zone: int = UNMARKED
    suspect: "Element | None" = None


class Block(NamedTuple):
    """A text block. ``fork`` is the depth of its lowest common ancestor with the previous block."""

    text: str
    element: Element
    link_share: float
    fork: int


class Page(NamedTuple):
    """A parsed page. Both lists are in document order, so parents precede their children."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse HTML into visible text blocks, tolerating malformed markup.

    Character references are decoded, whitespace and line breaks within a block are collapsed to a
    single space, and empty blocks are dropped.
    """
    parser = _BlockParser()
    if truncated_tag := _TRUNCATED_TAG.match(html, max(html.rfind("<"), 0)):
        html = html[: truncated_tag.start()]
    # Browsers treat marked sections as comments, but the standard library parser may raise on them.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    page = Page(parser.elements, parser.blocks)
    _resolve_zones(page)
    return page


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements, self.blocks = [Element("")], []
        self._open = self.elements[0]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._fork = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS or tag in ("html", "body"):
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.end_block()
            return
        attributes = dict(attrs)
        is_skipped = tag in _SKIPPED_TAGS or "hidden" in attributes
        is_skipped = is_skipped or bool(
            _HIDING_STYLE.search(attributes.get("style") or "")
        )
        if tag == "a":
            self._in_link = "href" in attributes
        effective_tag = (
            tag if tag in _BLOCK_TAGS or not self._is_box(tag, attributes) else "div"
        )
        if effective_tag in _BLOCK_TAGS:
            self.end_block()
            while self._open.tag == "p" or self._open.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_element()
        elif not is_skipped and not self._open.unread and tag != self._open.end_tag:
            return
        parent = self._open
        names = _extract_element_names(tag, attributes)
        self._open = Element(
            effective_tag,
            tag,
            parent,
            names,
            parent.depth + 1,
            is_skipped or parent.unread,
        )
        self._open.role = attributes.get("role")
        self._open.is_anchor = bool(attributes.get("id")) and not attributes.get(
            "class"
        )
        self._open_tags[tag] += 1
        self.elements.append(self._open)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        if self._open_tags.get(tag):
            while self._close_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open.unread:
            self._pieces.append(data)
            if self._in_link:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_density = min(self._link_chars / len(text), 1.0)
            self.blocks.append(Block(text, self._open, link_density, self._fork))
            self._fork = self._open.depth
        self._pieces, self._link_chars = [], 0

    def _is_box(self, tag: str, attributes: dict) -> bool:
        """Return whether to treat a non-block element as a block.

        This applies to custom elements and those with boilerplate hints, outside running text.
        """
        if self._open.tag not in CONTAINERS:
            return False
        is_block_like = "-" in tag or not HINT_WORDS.isdisjoint(
            _extract_element_names(tag, attributes)
        )
        return is_block_like and not any(map(str.strip, self._pieces))

    def _close_element(self) -> str:
        if self._open.tag != self._open.end_tag:
            self.end_block()
        tag, self._open = self._open.end_tag, self._open.parent
        self._open_tags[tag] -= 1
        self._fork = min(self._fork, self._open.depth)
        return tag


def _extract_element_names(tag: str, attributes: dict) -> tuple[str, ...]:
    """Return the words in an element's class, id, role, itemprop and any custom tag name."""
    values = map(attributes.get, ("class", "id", "role", "itemprop"))
    return _tokenize_names(" ".join(filter(None, [tag if "-" in tag else "", *values])))


@lru_cache(maxsize=4_096)
def _tokenize_names(names: str) -> tuple[str, ...]:
    words = (
        word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))
    )
    return tuple(map(_strip_affixes, words))


def _strip_affixes(word: str) -> str:
    match = word not in HINT_WORDS and _COMPOUND_NAME.fullmatch(word)
    return match[1] if match else word


def _resolve_zones(page: Page) -> None:
    """Set each element's ``suspect`` and ``zone``, using the higher of its own and parent zones."""
    title, main = (
        next((e for e in page.elements if e.tag == tag), None) for tag in ("h1", "main")
    )
    main_article = next(
        (element for element in get_path_to_root(title) if element.tag == "article"),
        None,
    )
    content_ancestors = {*get_path_to_root(main), *get_path_to_root(main_article)}

    for element in page.elements[1:]:
        own_zone = _get_declared_zone(element)
        parent_zone = element.parent.zone
        in_article = parent_zone in (ARTICLE, HEADER)
        element.suspect = element.parent.suspect
        if own_zone < HEADER and in_article and "header" in element.names:
            own_zone = HEADER
        elif element.tag == "form" or not HINT_WORDS.isdisjoint(element.names):
            element.suspect = element
        if own_zone == HEADER and not in_article:
            own_zone = FURNITURE
        elif (
            element.tag == "article"
            and main_article
            and element not in content_ancestors
        ):
            # Articles other than the one containing the title are teasers or user comments.
            own_zone = FURNITURE
        element.zone = max(own_zone, parent_zone)
        if element.zone == HEADER and element.tag in HEADINGS:
            element.zone = ARTICLE


def _get_declared_zone(element: Element) -> int:
    tag = _ROLE_TO_TAG.get(element.role, element.tag)
    if tag in _BOILERPLATE_TAGS or tag == "header":
        return HEADER if tag == "header" else FURNITURE
    names = element.names if HINT_WORDS.isdisjoint(element.names) else ()
    zones = (
        zone
        for zone, words in _CONTENT_WORDS.items()
        if not words.isdisjoint([tag, *names])
    )
    return next(zones, UNMARKED)


def get_path_to_root(element: Element | None) -> list[Element]:
    """Return an element and its ancestors, innermost first."""
    path = []
    while element:
        path.append(element)
        element = element.parent
    return path
