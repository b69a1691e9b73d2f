"""A lightweight HTML element tree that flags boilerplate based on the markup."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that group blocks, and so may contain an article.
CONTAINER_TAGS = frozenset("article body center div header main section td".split())

# Elements that start a new text block and close an open paragraph.
_BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)

# Elements with implied end tags: start tag -> (open tags it closes, ancestor tags that limit the search scope).
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Elements that render no body text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright foot footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sidebar social sponsor sponsored subscribe toolbar widget".split()
)

# Keywords that distinguish an article header from a page header.
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element with its span in the page's text fragments and its subtree's character and tag counts."""

    tag: str
    parent: "Element | None"
    start: int
    stop: int = 0
    depth: int = 0
    is_furniture: bool = False
    is_suspect: bool = False
    holds_article: bool = False
    children: list["Element"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0


class Page(HTMLParser):
    """Parse a page into ``elements`` (parents first) and text ``fragments``, where None marks a block boundary.

    The first element is the body. Missing end tags are inferred and unmatched ones are ignored. Parsing is
    iterative, so there is no limit on nesting depth.
    """

    def __init__(self, html: str):
        super().__init__()
        self.fragments: list[str | None] = []
        self.elements = [Element("body", None, 0)]
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = {}
        # HTMLParser raises on overlong numeric character references, and rescans the page for each unclosed "<".
        head, bracket, tail = _OVERLONG_CHAR_REF_PATTERN.sub(
            "&#65533", html
        ).rpartition(">")
        self.feed(head + bracket + re.split("<[A-Za-z/!?]", tail, maxsplit=1)[0])
        self.close()
        for element in self._open:
            element.stop = len(self.fragments)

    def _depth_of(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close_from(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            element.stop = len(self.fragments)
            if element.tag in _BLOCK_TAGS:
                self.fragments.append(None)

    def _classify(self, element: Element, attributes: dict[str, str | None]) -> None:
        class_and_id = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        tag = element.tag
        tokens = set(map(str.lower, _NAME_TOKEN_PATTERN.findall(class_and_id)))
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        matches_tag_or_role = (
            tag in BOILERPLATE_TAGS
            or tag == "form"
            or attributes.get("role") in _BOILERPLATE_ROLES
        )
        is_header = (
            tag == "header" or "header" in tokens
        ) and not tokens & _ARTICLE_KEYWORDS
        matches_keyword = bool(tokens & _BOILERPLATE_KEYWORDS) and not self._depth_of(
            "pre", "code"
        )
        element.is_furniture = is_hidden or tag in _IGNORED_TAGS
        element.is_suspect = (
            matches_tag_or_role
            or matches_keyword
            or (is_header and not self._depth_of("article", "main"))
        )
        element.holds_article = element.tag in ("h1", "main")

    def handle_starttag(self, tag, attrs):
        if tag in _IMPLIED_END_TAGS and (
            depth := self._depth_of(*_IMPLIED_END_TAGS[tag][0])
        ) > self._depth_of(*_IMPLIED_END_TAGS[tag][1]):
            self._close_from(depth)
        if tag in _BLOCK_TAGS:
            if self._depths.get("p") and (
                depth := self._depth_of("p")
            ) > self._depth_of(*_IGNORED_TAGS):
                self._close_from(depth)
            self.fragments.append(None)
        elif tag == "br":
            self.fragments.append(" ")
        if tag in ("html", "head", "body", "base", "link", "meta"):
            return
        element = Element(
            tag,
            self._open[-1],
            len(self.fragments),
            len(self.fragments),
            len(self._open),
        )
        self._classify(element, dict(attrs))
        self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag):
        self._close_from(self._depth_of(tag))

    def handle_data(self, data):
        self.fragments.append(data)
        n_chars = len(data.strip())
        self._open[-1].chars += n_chars
        if self._depths.get("a"):
            self._open[-1].link_chars += n_chars

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>`` as a browser does; the base implementation raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i, j):
        """Skip line number tracking, which is not needed and costs a second pass over the page."""
        return j
