"""Split a web page into lines, one per text block, using the standard library's HTML parser."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ROOT_TAGS = ("", "html", "body")

# HTML tags grouped by category.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer discussion foot footer gdpr header login masthead menu menubar modal nav navbar
    navigation newsletter notice overlay pager pagination paywall popup promo rail recommended
    related replies reply responses search share sharing sidebar signup social sponsor sponsored
    subscribe teaser teasers toolbar topbar widget""".split()
)
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier and taxonomy classes (e.g. "has-sidebar"), which don't identify the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# HTMLParser raises on non-CDATA marked sections and overlong numeric character references.
_MARKED_SECTION = re.compile(r"<!\[(?!CDATA\[)")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element and the range of lines it spans."""

    tag: str
    parent: "Element | None"
    first_line: int
    end_line: int = 0
    classes: str = ""
    is_furniture: bool = False
    is_main: bool = False
    is_unshown: bool = False
    is_header: bool = False

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass
class Line:
    """A text block, with its tag count since the previous line and its link character count."""

    text: str
    n_tags: int
    n_linked: int
    element: Element


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = Element("", None, 0)
        self.elements = [self.open]
        self.lines = []
        self.depths = Counter()
        self.parts, self.n_tags, self.n_linked = [], 0, 0
        self.in_link = self.after_break = False

    def _end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append(Line(text, self.n_tags, self.n_linked, self.open))
            self.n_tags = 0
        self.parts, self.n_linked = [], 0

    def _leave(self) -> str:
        closed, self.open = self.open, self.open.parent
        closed.end_line = len(self.lines)
        self.depths[closed.tag] -= 1
        return closed.tag

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        labels = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        # Per the HTML standard, a nested article represents a comment on the outer article.
        is_reply = tag == "article" and self.depths["article"] > 0
        is_main = not is_reply and (
            tag in ("article", "main")
            or attributes.get("role") in ("article", "main")
            or attributes.get("itemprop") == "articleBody"
        )
        names = [
            name.lower()
            for name in _NAME_TOKEN.findall(_MODIFIER_CLASS.sub("", labels))
        ]
        has_boilerplate_name = (
            tag not in ROOT_TAGS and not _BOILERPLATE_NAMES.isdisjoint(names)
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or has_boilerplate_name or is_reply
        is_hidden = (
            self.open.is_unshown
            or tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
            or (is_boilerplate and tag not in _BLOCK_TAGS)
        )
        if tag in _BLOCK_TAGS or is_hidden:
            flags = (is_boilerplate, is_main, is_hidden, "header" in (tag, *names))
            classes = attributes.get("class", "")
            self.open = Element(tag, self.open, len(self.lines), 0, classes, *flags)
            self.elements.append(self.open)
            self.depths[tag] += 1

    def handle_starttag(self, tag, attrs):
        if not self.open.is_unshown:
            if tag in _BLOCK_TAGS or (tag == "br" and self.after_break):
                self._end_line()
            elif tag == "br":
                self.parts.append(" ")
                self.after_break = True
            while tag in _BLOCK_TAGS and (
                self.open.tag == "p" or self.open.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            self.n_tags += 1
        attributes = {name: value or "" for name, value in attrs}
        if tag == "a":
            self.in_link = "href" in attributes
        if tag not in _VOID_TAGS:
            self._enter(tag, attributes)

    def handle_endtag(self, tag):
        if tag == "a" or tag in _BLOCK_TAGS:
            self.in_link = False
        while self.depths[tag]:
            if not self.open.is_unshown:
                self._end_line()
            if self._leave() == tag:
                break

    def handle_data(self, data):
        if not self.open.is_unshown:
            self.parts.append(data)
            self.n_linked += self.in_link * len(data.strip())
            self.after_break = self.after_break and data.isspace()

    def close(self):
        super().close()
        self._end_line()
        while self.open:
            self._leave()


def parse_html_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return the page's visible text lines and its elements in document order."""
    parser = _LineParser()
    cleaned_html = _MARKED_SECTION.sub("<!", html.lstrip("\N{BYTE ORDER MARK}"))
    parser.feed(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", cleaned_html))
    parser.close()
    return parser.lines, parser.elements
