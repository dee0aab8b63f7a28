"""Parse possibly malformed HTML into text blocks and the elements that span them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# HTML tag categories: void elements have no content, inline elements do not break a line, non-text
# elements are not rendered as text, and boilerplate elements surround the main content.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label "
    "mark nobr q rp rt ruby s samp select small span strike strong sub sup svg time tt u var "
    "wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())

# Keywords in an element's class, id or role that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Names such as "has-sidebar" describe the page layout and do not indicate boilerplate.
_LAYOUT_KEYWORDS = {"has", "no", "with", "without"}
# Blogs add taxonomy classes to articles, e.g. "category-social-media".
_TAXONOMY_PREFIXES = ("category-", "tag-", "topic-")
# Boilerplate markers that also appear on full-page wrappers, e.g. "content-sidebar-wrap".
_WRAPPER_KEYWORDS = {"ad", "ads", "form", "sidebar", "widget"}

# The open elements each start tag implicitly closes, and the containers that limit its scope.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr"}} | {
    tag: siblings for siblings in ({"dt", "dd"}, {"td", "th"}) for tag in siblings
}
_CONTAINER_TAGS = {"ul", "ol", "menu", "dl", "table"}

# Page zones: outside the article, anywhere on a page with no article markup, inside the article.
AROUND, UNMARKED, INSIDE = _ZONES = range(3)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True)
class _Element:
    tag: str
    first_block: int = 0
    is_unseen: bool = False
    furniture_signs: frozenset[str] = frozenset()
    in_article: bool = False
    in_link: bool = False
    in_code: bool = False
    # Block indices collected so far for the enclosing article, if its wrapper looks like boilerplate.
    wrapped: list[int] | None = None
    content: list[str] = field(default_factory=list)


class Outline:
    """A parsed page: its text ``blocks``, ``subtrees`` and candidate ``main`` content blocks.

    A subtree is a block-level element containing text. It is represented by a hash of its tags and
    text (ignoring attributes) and its first and last block indices. The hash modulo 3 encodes the
    subtree's zone, so identical content is counted separately in each zone.
    """

    def __init__(self, html: str) -> None:
        self.blocks: list[str] = []
        self._closed: list[tuple[int, int, int, bool]] = []
        self._marked: list[int] = []
        self._unmarked: list[int] = []
        self._headlined: dict[int, list[int]] = {}
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._text: list[str] = []
        self._only_links = True

        position = 1 if html.startswith("\N{ZERO WIDTH NO-BREAK SPACE}") else 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            _, closing_slash, tag, attributes = markup.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[position:])
        self._close_through("")
        self._marked = self._marked or self._wrapped_article()

    @property
    def subtrees(self) -> list[tuple[int, int, int]]:
        """The hash, first block index and last block index of each subtree."""
        outside_zone = AROUND if self._marked else UNMARKED
        return [
            (
                digest * len(_ZONES) + (INSIDE if in_article else outside_zone),
                first,
                last,
            )
            for digest, first, last, in_article in self._closed
        ]

    @property
    def main(self) -> list[int]:
        """Indices of candidate main content blocks, limited to the article if the page marks one."""
        return self._marked or self._unmarked

    def _wrapped_article(self) -> list[int]:
        """Return the block indices of the longest article inside a boilerplate-like wrapper.

        An article qualifies only if it has an ``h1`` and more text than the unmarked blocks.
        """
        longest = max(
            [self._unmarked, *self._headlined.values()],
            key=lambda indices: sum(len(self.blocks[index]) for index in indices),
        )
        return [] if longest is self._unmarked else longest

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_unseen:
            self._text.append(unescape(text))
            if self._only_links and not self._open[-1].in_link:
                self._only_links = not any(map(str.isalnum, self._text[-1]))

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            parent = self._open[-1]
            if not parent.furniture_signs:
                self._consider(len(self.blocks), parent)
            parent.content.append(text)
            self.blocks.append(text)
        self._text, self._only_links = [], True

    def _consider(self, block_index: int, parent: _Element) -> None:
        if parent.wrapped is not None:
            parent.wrapped.append(block_index)
            if self._open_tags["h1"]:
                self._headlined[parent.wrapped[0]] = parent.wrapped
        elif parent.in_article:
            self._marked.append(block_index)
        elif not self._only_links:
            self._unmarked.append(block_index)

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag not in _INLINE_TAGS and (tag == "hr" or tag not in _VOID_TAGS):
            if not self._open[-1].is_unseen and tag not in _NON_TEXT_TAGS:
                self._end_block()
                self._end("p")
            self._end_sibling(tag)
        if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag == "svg"):
            self._open.append(
                _create_child(self._open[-1], tag, attributes, len(self.blocks))
            )
            self._open_tags[tag] += 1

    def _end_sibling(self, tag: str) -> None:
        siblings = _IMPLIED_END_TAGS.get(tag, ())
        for element in (
            reversed(self._open) if any(map(self._open_tags.get, siblings)) else ()
        ):
            if element.tag in siblings:
                return self._close_through(element.tag)
            if element.tag in _CONTAINER_TAGS:
                return None
        return None

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close_through(tag)

    def _close_through(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        while True:
            element = self._open[-1]
            is_block = element.tag not in _INLINE_TAGS and not element.is_unseen
            if is_block:
                self._end_block()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.content and self._open:
                content = "\0".join([element.tag, *element.content]).encode()
                digest = xxhash.xxh3_64_intdigest(content) >> 3
                self._open[-1].content.append(str(digest))
                if is_block:
                    last_block = len(self.blocks) - 1
                    self._closed.append(
                        (digest, element.first_block, last_block, element.in_article)
                    )
            if element.tag == tag:
                return


def _create_child(
    parent: _Element, tag: str, attributes: str, first_block: int
) -> _Element:
    """Create an element from its tag, its attributes and the state inherited from ``parent``."""
    attr_map = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    markers = {tag} & _BOILERPLATE_TAGS
    # Inside code blocks, classes such as "comment" are only used for syntax highlighting.
    if (
        attr_map
        and tag not in ("html", "body")
        and not (parent.in_code and tag in _INLINE_TAGS)
    ):
        markers |= _find_boilerplate_keywords(tag, attr_map)
    if parent.in_article:
        markers.discard("header")

    is_main = tag == "main" or attr_map.get("role") == "main"
    inherited_markers = parent.furniture_signs
    wrapped_blocks = parent.wrapped
    if is_main:
        inherited_markers = frozenset()
        wrapped_blocks = None
    elif (
        tag == "article"
        and inherited_markers
        and inherited_markers <= _WRAPPER_KEYWORDS
    ):
        inherited_markers = frozenset()
        wrapped_blocks = []

    is_hidden = "hidden" in attr_map or "display:none" in attr_map.get(
        "style", ""
    ).replace(" ", "")
    # Inline elements do not form their own block, so they can only be dropped by hiding their text.
    is_hidden |= tag in _INLINE_TAGS and bool(markers)
    return _Element(
        tag,
        first_block,
        is_unseen=parent.is_unseen or tag in _NON_TEXT_TAGS or is_hidden,
        furniture_signs=inherited_markers | markers,
        in_article=parent.in_article or is_main or tag == "article",
        in_link=parent.in_link or tag == "a",
        in_code=parent.in_code or tag in ("code", "pre"),
        wrapped=wrapped_blocks,
    )


def _find_boilerplate_keywords(tag: str, attr_map: dict[str, str]) -> set[str]:
    """Return the boilerplate keywords in an element's class, id and role.

    Heading ids are ignored because they only repeat the heading text.
    """
    keys = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    keywords = set()
    for name in " ".join(attr_map.get(key, "") for key in keys).split():
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        is_taxonomy = tag == "article" and name.startswith(_TAXONOMY_PREFIXES)
        if not is_taxonomy and not words & _LAYOUT_KEYWORDS:
            keywords |= words & _BOILERPLATE_KEYWORDS
    return keywords
