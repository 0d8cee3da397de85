"""Parse a possibly malformed HTML page into a flattened element tree with a hash for each subtree.

The parser uses no recursion or backtracking, so it runs in time linear in the page length at any nesting depth.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

from xxhash import xxh3_64_intdigest

# HTML tag categories: block (breaks the line), void (has no content) and raw text (content is not parsed as markup).
BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
TAGS_WITHOUT_NODE = VOID_TAGS | RAW_TEXT_TAGS | {"", "html", "head", "body"}
# Start tag -> (open tags it implicitly closes, scope boundary tags that prevent this if opened more recently).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sharing sidebar social sponsor sponsored subscribe".split()
)
# Boilerplate keywords that, when used alone inside the content, may instead name its topic or one of its sections.
AMBIGUOUS_WORDS = frozenset(
    "advertising consent cookie cookies menu navigation notice sharing social".split()
)
# Words for position or shape. A name marks boilerplate only if all its non-boilerplate words are in this set.
LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box btn button buttons container form global icons inline inner item left "
    "links list main mobile page panel posts primary reader right secondary section signup site slot thread top unit "
    "user widget wrap wrapper".split()
)
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Exact class names or ids that mark the main content on pages without an article element.
CONTENT_NAMES = frozenset(
    "article article-body entry-content main main-content post post-content story".split()
)
# Classes with these prefixes describe the page or its topic, not the element.
DESCRIPTIVE_PREFIXES = ("has-", "no-", "with-", "category-", "tag-")

# Content zones, from least to most specific.
BODY, MAIN, ARTICLE = range(3)

TOKEN_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
CAMEL_CASE_PATTERN = re.compile("(?<=[a-z])(?=[A-Z])")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Element:
    """A node in a page's element tree.

    ``key`` hashes the node's path and the tags and text of its subtree. ``place`` hashes its path and class.
    ``is_furniture`` flags boilerplate, and ``is_named_furniture`` flags boilerplate detected from the class or id.
    """

    def __init__(self, tag: str, attributes: dict[str, str], parent: "Element | None"):
        self.tag, self.parent = tag, parent
        parent_zone = parent.zone if parent else BODY
        self.zone = max(_classify_zone(tag, attributes), parent_zone)
        self.is_furniture = _is_boilerplate(tag, attributes, parent_zone)
        self.is_named_furniture = bool(attributes) and _has_boilerplate_name(
            tag, attributes, parent_zone
        )
        self.in_link = tag == "a" or bool(parent and parent.in_link)
        self.block = self if tag in BLOCK_TAGS or parent is None else parent.block
        self.path = (
            _hash(f"{parent and parent.path}/{tag}")
            if self.block is self
            else parent.path
        )
        self.place = (
            self.path ^ _hash(attributes["class"])
            if "class" in attributes
            else self.path
        )
        self.parts = [tag]
        self.size = self.link_size = self.key = 0
        self.has_headline = tag == "h1"
        self.has_main = tag == "main"
        self.has_heading = tag in HEADING_TAGS

    def close(self) -> None:
        digest = _hash("\0".join(self.parts))
        self.key = digest ^ self.path
        self.parts.clear()
        if self.parent and self.size:
            self.parent.parts.append(str(digest))
            self.parent.size += self.size
            self.parent.link_size += self.link_size
            self.parent.has_headline |= self.has_headline
            self.parent.has_heading |= self.has_heading
            self.parent.has_main |= self.has_main


class Page:
    """A parsed page: ``elements`` in pre-order, and decoded ``texts`` as ``(element, text)`` in document order."""

    def __init__(self, html: str):
        root = Element("body", {}, None)
        self.elements = [root]
        self.texts: list[tuple[Element, str]] = []
        self._open = [root]
        self._depths = defaultdict(lambda: [0])
        for text, is_end_tag, tag, attributes in _tokenize_html(html):
            if text:
                self._add_text(_decode_entities(text) if "&" in text else text)
            if tag in BLOCK_TAGS:
                self.texts.append((root, " "))
            if tag in TAGS_WITHOUT_NODE:
                continue
            if is_end_tag:
                self._end(tag)
            elif not _is_self_closing(attributes):
                self._start(tag, attributes)
        self._close_from(0)
        self._settle_furniture()

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        self.texts.append((element, text))
        if stripped := text.strip():
            element.parts.append(stripped)
            element.size += len(stripped)
            element.link_size += len(stripped) * element.in_link

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and (paragraph_depth := self._depths["p"][-1]):
            self._close_from(paragraph_depth)
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max((self._depths[t][-1] for t in tags), default=0)
                for tags in IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)
        self.elements.append(
            Element(
                tag,
                _parse_semantic_attributes(attributes) if attributes else {},
                self._open[-1],
            )
        )
        self._depths[tag].append(len(self._open))
        self._open.append(self.elements[-1])

    def _end(self, tag: str) -> None:
        """Handle an end tag, ignoring it if it is unmatched or only closes inline formatting around an open block."""
        if depth := self._depths[tag][-1]:
            element = self._open[depth]
            is_boilerplate = element.is_furniture or element.is_named_furniture
            if (
                tag in BLOCK_TAGS
                or tag == "a"
                or is_boilerplate
                or element.block is self._open[-1].block
            ):
                self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            element.close()

    def _settle_furniture(self) -> None:
        """Finalise the boilerplate flags.

        A container of the main content is never flagged just for its class or id, or for being a form. Articles
        separate from the main one are treated as comments or teasers.
        """
        for element in self.elements:
            has_most_content = (
                element.has_headline and 2 * element.size > self.elements[0].size
            )
            if element.has_main or (
                has_most_content
                and element.tag in ("form", "div", "section", "article")
            ):
                element.is_furniture = element.is_named_furniture = False
        main_article, other_articles = self._main_article()
        for other in other_articles:
            other.is_furniture = (
                other.parent is not main_article.parent
                or other.has_heading < main_article.has_heading
            )
        container = main_article or self._bulk_of_prose()
        while container:
            container.is_named_furniture, container = False, container.parent
        for element in self.elements:
            element.is_furniture |= element.is_named_furniture

    def _main_article(self) -> tuple[Element | None, list[Element]]:
        """Return the top-level article most likely to be the main content, if any, and the other top-level articles."""
        boilerplate = with_descendants(
            self, {element for element in self.elements if element.is_furniture}
        )
        named_boilerplate = with_descendants(
            self, {element for element in self.elements if element.is_named_furniture}
        )
        candidates = (
            element
            for element in self.elements[1:]
            if element.size and element not in boilerplate
        )
        articles = [
            element
            for element in candidates
            if element.zone == ARTICLE > element.parent.zone
        ]

        def score_article(article: Element) -> tuple:
            return (
                article.has_headline,
                article not in named_boilerplate,
                article.has_heading * (article.size - article.link_size),
            )

        best = max(articles, key=score_article, default=None)
        if best in named_boilerplate and not best.has_heading:
            text_elements = (
                element
                for element, text in self.texts
                if text.strip() and element.block.tag not in HEADING_TAGS
            )
            if any(
                element not in boilerplate
                and element not in named_boilerplate
                and not element.in_link
                for element in text_elements
            ):
                return None, []
        return best, [article for article in articles if article is not best]

    def _bulk_of_prose(self) -> Element | None:
        """Return the innermost element that contains all text outside links, headings and flagged boilerplate."""
        boilerplate = with_descendants(
            self, {element for element in self.elements if element.is_furniture}
        )
        sizes = defaultdict(int)
        for element, text in self.texts:
            if (
                element not in boilerplate
                and not element.in_link
                and element.block.tag not in HEADING_TAGS
            ):
                sizes[element] += len(text.strip())
        for element in reversed(self.elements[1:]):
            sizes[element.parent] += sizes[element]
        total = sizes[self.elements[0]]
        return next(
            (
                element
                for element in reversed(self.elements)
                if 0 < sizes[element] == total
            ),
            None,
        )


def with_descendants(page: Page, elements: set[Element]) -> set[Element]:
    """Add all descendants of ``elements`` to the set in place, and return it."""
    for element in page.elements if elements else ():
        if element.parent in elements:
            elements.add(element)
    return elements


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding text, is end tag, name, attributes)`` per tag. Comments and end of input have no name."""
    position = 0
    while token := TOKEN_PATTERN.search(html, position):
        slash, name, attributes = token.groups("")
        name = name.lower()
        yield html[position : token.start()], bool(slash), name, attributes
        position = token.end()
        if name in RAW_TEXT_TAGS and not slash and not _is_self_closing(attributes):
            end_tag = re.compile(rf"</{name}[\s/>]", re.IGNORECASE).search(
                html, position
            )
            position = end_tag.start() if end_tag else len(html)
    yield html[position:], False, "", ""


def _parse_semantic_attributes(attributes: str) -> dict[str, str]:
    """Parse and lower-case the attributes used for classification, converting classes and ids to kebab-case."""
    pairs = (
        (name.lower(), "".join(value))
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    )
    return {
        name: (
            CAMEL_CASE_PATTERN.sub("-", value) if name in ("class", "id") else value
        ).lower()
        for name, value in pairs
        if name in ("class", "hidden", "id", "role", "style")
    }


def _is_self_closing(attributes: str) -> bool:
    """Check whether a tag is self-closing. The slash in ``<a href=/>`` is part of the value and does not count."""
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating numeric ones to eight significant digits.

    Python rejects integers with thousands of digits, and eight digits are already outside the Unicode range.
    """
    return unescape(NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))


def _classify_zone(tag: str, attributes: dict[str, str]) -> int:
    if tag == "article" or attributes.get("role") == "article":
        return ARTICLE
    has_content_name = bool(attributes) and not CONTENT_NAMES.isdisjoint(
        _get_class_and_id_names(attributes)
    )
    return (
        MAIN
        if tag == "main" or attributes.get("role") == "main" or has_content_name
        else BODY
    )


def _get_class_and_id_names(attributes: dict[str, str]) -> list[str]:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    return [name for name in names if not name.startswith(DESCRIPTIVE_PREFIXES)]


def _is_boilerplate(tag: str, attributes: dict[str, str], parent_zone: int) -> bool:
    """Check whether an element is boilerplate based on its tag, role or visibility.

    A header inside the content is kept because it holds the headline. A nested article is treated as a comment.
    """
    if tag in BOILERPLATE_TAGS or (tag, parent_zone) in (
        ("header", BODY),
        ("article", ARTICLE),
    ):
        return True
    if not attributes:
        return False
    is_hidden = "hidden" in attributes or bool(
        HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    return is_hidden or attributes.get("role") in BOILERPLATE_ROLES


def _has_boilerplate_name(
    tag: str, attributes: dict[str, str], parent_zone: int
) -> bool:
    """Check whether a whole class name or id marks the element as boilerplate.

    ``comment-list`` matches, but ``comments-open`` and ``social-impact`` do not. Inside the content, names on
    paragraphs and inline elements are ignored.
    """
    if tag in HEADING_TAGS or (
        parent_zone != BODY
        and (tag in ("p", "pre", "blockquote") or tag not in BLOCK_TAGS)
    ):
        return False
    for name in _get_class_and_id_names(attributes):
        words = set(re.findall("[a-z]+", name))
        is_unambiguous = parent_zone == BODY or not (
            "header" in words or (len(words) == 1 and words <= AMBIGUOUS_WORDS)
        )
        if is_unambiguous and set() < words - LAYOUT_WORDS <= BOILERPLATE_WORDS:
            return True
    return False


def _hash(text: str) -> int:
    """Return a 63-bit hash, so that it fits a signed long column."""
    return xxh3_64_intdigest(text.encode()) >> 1
