"""Tokenize possibly malformed HTML into a flat list of tags and text with structural context."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import takewhile
from typing import NamedTuple

# Page zones: an article, the main element, a form, boilerplate such as menus and ads (FURNITURE),
# and everything else (BODY).
ARTICLE = "article"
MAIN = "main"
FORM = "form"
FURNITURE = "furniture"
BODY = "body"
NON_CONTENT_ZONES = (FORM, FURNITURE)

# HTML elements grouped by role.
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p blockquote pre ul ol li dl dt dd figure figcaption".split()
)
TABLE_TAGS = frozenset("table caption thead tbody tfoot tr th td".split())
LAYOUT_TAGS = frozenset(
    "html head body main article section header div center hr".split()
)
SIBLING_CLOSED_TAGS = frozenset("li dt dd tr th td option".split())
BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select svg template".split()
)
_KNOWN_TAGS = INLINE_TAGS | PROSE_TAGS | TABLE_TAGS | LAYOUT_TAGS
# Lists, quotations and tables are part of the surrounding text. Table cells still count as
# containers because one may hold an entire article.
_NON_CONTAINER_TAGS = (PROSE_TAGS | TABLE_TAGS) - {"td"}

# Keywords in a class, id or role that indicate boilerplate. HEADER_KEYWORDS apply only outside
# the article and main zones.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies reply share sharing"
    " sidebar social sponsor sponsored subscribe toolbar".split()
)
HEADER_KEYWORDS = frozenset("header masthead topbar".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+(?:>|\Z)
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+)(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Names like has-sidebar, tag-social or post-header describe content rather than boilerplate.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)-\S*|(?:post|entry|article)[-_]+header"
)


class Container(NamedTuple):
    """A layout element, such as a div. ``parent`` is the enclosing container's ``number``."""

    number: int = 0
    parent: int = -1
    name: str = BODY
    attributes: str = ""

    def is_like(self, other: "Container") -> bool:
        """Return whether both are siblings with the same name and attributes, ignoring digits."""
        attrs, other_attrs = (
            re.sub("[0-9]", "", node.attributes) for node in (self, other)
        )
        return (self.parent, self.name, attrs) == (
            other.parent,
            other.name,
            other_attrs,
        )


class Token(NamedTuple):
    """An HTML tag (``text`` is None) or the decoded text between two tags.

    ``element`` is the tag name or, for text, the name of the enclosing block element. Tokens with
    the same ``block`` number render as one paragraph inside ``container``.
    """

    element: str
    zone: str
    block: int
    text: str | None = None
    words: int = 0
    in_link: bool = False
    container: Container = Container()

    @property
    def is_headline(self) -> bool:
        return self.element == "h1" and self.words > 0 and not self.in_link


def tokenize_page(html: str) -> list[Token]:
    """Tokenize a page, collapsing the tags of each boilerplate section into a single tag.

    Content wrappers are often named after an adjacent sidebar. If most words and all headlines are
    classified as boilerplate, the page is parsed again with the first sidebar that contains a
    headline treated as a plain element.
    """
    stack = _OpenElements()
    tokens = list(_iter_tokens(html, stack))
    if wrapper_id := stack.sidebar_with_headline:
        content = [token for token in tokens if token.zone != FURNITURE]
        is_mostly_boilerplate = 2 * sum(t.words for t in content) < sum(
            t.words for t in tokens
        )
        if is_mostly_boilerplate and not any(token.is_headline for token in content):
            tokens = list(_iter_tokens(html, stack := _OpenElements(wrapper_id)))
    for i, token in enumerate(
        takewhile(lambda token: token.block < stack.story, tokens)
    ):
        if token.zone == ARTICLE:
            tokens[i] = token._replace(zone=FURNITURE)
    return tokens


def _iter_tokens(html: str, open_elements: "_OpenElements") -> Iterator[Token]:
    block_id, in_link = 0, False
    for text, is_end_tag, name, attributes in _iter_tags(html):
        _, element, zone, container, _, _ = open_elements.innermost
        if text := unescape(text) + " " * (name == "br"):
            token = Token(
                element, zone, block_id, text, len(text.split()), in_link, container
            )
            if token.is_headline:
                open_elements.note_headline()
            yield token
        if not name:
            continue
        if name == "a":
            in_link = not is_end_tag
        if name not in INLINE_TAGS:
            block_id += 1
            in_link = in_link and not is_end_tag
        if is_end_tag:
            open_elements.close(name)
        else:
            open_elements.open(name, attributes, block_id)
        if zone not in NON_CONTENT_ZONES:
            if open_elements.innermost.zone in NON_CONTENT_ZONES:
                name = FURNITURE
            elif name not in _KNOWN_TAGS:
                name = "div"
            yield Token(name, zone, block_id - (is_end_tag and name not in INLINE_TAGS))


def _iter_tags(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, name, attributes) for each tag."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        slash, name, attributes = match.groups("")
        text = html[position : match.start()]
        name = name.lower()
        position = match.end()
        if name in RAW_TEXT_TAGS:
            if not slash and not attributes.endswith("/"):
                end_tag = re.compile(rf"</{name}\b", re.IGNORECASE).search(
                    html, position
                )
                position = end_tag.start() if end_tag else len(html)
            name = ""
        yield text, bool(slash), name, attributes
    yield html[position:], False, "", ""


class _OpenElement(NamedTuple):
    """Parser state for an open element.

    ``container`` is the container for its own text and ``within`` the one for its child blocks.
    Inline elements inherit both, along with ``element``, from the enclosing block. ``origin`` is
    the root container of its zone.
    """

    name: str = ""
    element: str = BODY
    zone: str = BODY
    container: Container = Container()
    within: Container = Container()
    origin: Container = Container()


class _OpenElements:
    """Stack of open elements that tolerates missing or unmatched end tags.

    ``story`` is the number of the first article with a headline; other articles are treated as
    comments or teasers. The attributes of the element numbered ``wrapper_id`` are ignored.
    """

    def __init__(self, wrapper_id: int | None = None):
        self.story = self.sidebar_with_headline = 0
        self.innermost = _OpenElement()
        self._wrapper = wrapper_id
        self._outer = []
        self._counts = Counter()

    def note_headline(self) -> None:
        zone = self.innermost.zone
        zone_root = self.innermost.origin
        if zone == ARTICLE:
            self.story = self.story or zone_root.number
        elif zone == FURNITURE and "sidebar" in zone_root.attributes.lower():
            self.sidebar_with_headline = self.sidebar_with_headline or zone_root.number

    def open(self, name: str, attributes: str, block_id: int) -> None:
        element = self.innermost.element
        ends_paragraph = element == "p" and name not in INLINE_TAGS
        if ends_paragraph or (name == element and name in SIBLING_CLOSED_TAGS):
            self.close(element)
        if (
            name in VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        _, element, parent_zone, container, block_container, zone_root = self.innermost
        attributes = "" if block_id == self._wrapper else attributes
        is_secondary_article = name == ARTICLE and self.story
        zone = (
            FURNITURE
            if is_secondary_article
            else _resolve_zone(parent_zone, name, attributes)
        )
        if zone != parent_zone:
            zone_root = Container(block_id, block_container.number, zone, attributes)
        if name not in INLINE_TAGS:
            element = name if name in _KNOWN_TAGS else "div"
            container = block_container
            if zone != parent_zone:
                block_container = zone_root
            elif name not in _NON_CONTAINER_TAGS:
                block_container = Container(
                    block_id, block_container.number, name, attributes
                )
        self._outer.append(self.innermost)
        self.innermost = _OpenElement(
            name, element, zone, container, block_container, zone_root
        )
        self._counts[name] += 1

    def close(self, name: str) -> None:
        remaining = self._counts[name] - 1
        while self._counts[name] > remaining >= 0:
            self._counts[self.innermost.name] -= 1
            self.innermost = self._outer.pop()


def _resolve_zone(parent_zone: str, name: str, attribute_text: str) -> str:
    if parent_zone == FURNITURE and name != MAIN:
        return FURNITURE
    words, role = set(), name
    if attribute_text and name not in ("html", "body"):
        matches = _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
        attributes = {key: value.strip("\"'") for key, value in matches}
        if "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", ""):
            return FURNITURE
        labels = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
        words = set(re.findall("[a-z]+", _DESCRIPTIVE_CLASS_PATTERN.sub("", labels)))
        role = attributes.get("role", name)
    if MAIN in (name, role) and ARTICLE not in (name, parent_zone):
        return MAIN
    is_page_header = parent_zone not in (ARTICLE, MAIN) and (
        name == "header" or words & HEADER_KEYWORDS
    )
    if name in BOILERPLATE_TAGS or words & BOILERPLATE_KEYWORDS or is_page_header:
        return FURNITURE
    if ARTICLE in (name, role):
        return ARTICLE
    return FORM if name == FORM else parent_zone
