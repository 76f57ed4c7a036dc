"""Extract lines of text from a web page, with blank lines marking layout boundaries.

Pages are often served as a single line, so line breaks in the source are ignored. Each text block
produces one line. Where a container element opens or closes between two lines, one blank line is
inserted for every block tag stripped between them.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by their role in a page. All other tags are treated as inline.
_HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _names("p pre blockquote figcaption caption address")
_CONTAINER_TAGS = _names(
    "html body main article section div td center header footer nav aside form"
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _CONTAINER_TAGS
    | _names("ul ol li dl dt dd table tr th figure details summary br hr")
)
_EMBEDDED_CONTENT_TAGS = _names("figure table pre blockquote")
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _names(
    "title script style noscript template svg canvas iframe object audio video"
)
_BOILERPLATE_TAGS = _names("nav aside footer menu dialog button select textarea label")
# Blocks with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": _names("li"),
    "tr": _names("tr"),
    **dict.fromkeys(("td", "th"), _names("td th tr")),
    **dict.fromkeys(("dt", "dd"), _names("dt dd")),
}
# ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_ROLES = _names(
    "navigation contentinfo complementary search dialog alertdialog alert"
)
_HEADER_KEYWORDS = _names("header masthead banner topbar")
_BOILERPLATE_KEYWORDS = _names(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager footer copyright sidebar"
    " aside widget related recommended share sharing social notice cookie cookies consent popup"
    " modal newsletter subscribe signup login ad ads advert adverts advertisement advertising"
    " sponsor sponsored promo comment comments reply replies"
)
# Keywords that only describe position or layout, as in "sidebar-left" or "comment-list".
_LAYOUT_KEYWORDS = _names(
    "site page global main primary secondary top bottom left right inner outer inline sticky mobile"
    " box bar block area section panel slot unit wrap wrapper container list item items form body"
    " links buttons icons post posts article articles stories user reader thread js"
)

# Common class names for an article's own header.
_ARTICLE_HEADER_PATTERN = re.compile(
    r"(?:article|post|entry|story)[-_]*header", re.IGNORECASE
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z0-9][A-Za-z0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MAX_LINK_DENSITY = 0.7
# Maximum length of a label such as a name, date or caption. Longer text counts as a paragraph.
MAX_LABEL_CHARS = 60


@dataclass(eq=False)
class Element:
    tag: str
    parent: "Element | None" = None
    classes: str = ""
    # Drop reason, if any: "unseen" (not visible text), "furniture" (boilerplate tag or role),
    # "header", or "named" (a form, or a boilerplate class or id).
    reason: str | None = None
    # Elements are numbered in document order. Descendants have numbers below ``end``.
    number: int = -1
    end: float = math.inf
    holds_main: bool = False
    # Whether the element contains the first heading of its enclosing article.
    opens_article: bool = False
    dropped: bool = False

    def __post_init__(self):
        parent = self.parent
        self.page = parent.page if parent else self
        self.block = self if self.tag in _BLOCK_TAGS else parent.block
        self.box = self if self.tag in _CONTAINER_TAGS else parent.box
        self.article = (
            parent and parent.article or (self if self.tag == "article" else None)
        )
        self.exhibit = (
            self if self.tag in _EMBEDDED_CONTENT_TAGS else parent and parent.exhibit
        )
        self.in_content = (
            self.tag in ("article", "main") or parent and parent.in_content
        )
        self.in_link = (
            self.tag == "a" or self.tag not in _CONTAINER_TAGS and parent.in_link
        )

    @property
    def kind(self) -> tuple:
        """Grouping key shared by siblings rendered from the same template."""
        return self.parent, self.tag, self.classes

    def holds(self, other: "Element | None") -> bool:
        return other is not None and self.number <= other.number < self.end


class Line(NamedTuple):
    text: str = ""
    # Number of characters outside links; at least 1 unless the line is blank or a menu.
    weight: int = 0
    # The innermost element containing the start of the text.
    element: Element | None = None
    # Number of block boundaries before the line, and how many of those are container boundaries.
    n_edges: int = 0
    n_box_edges: int = 0
    is_headline: bool = False

    @property
    def is_heading(self) -> bool:
        return self.element.block.tag in _HEADING_TAGS

    @property
    def is_prose(self) -> bool:
        """Whether this is a paragraph, heading, item or embedded content, not bare container text."""
        return self.element.block.tag not in _CONTAINER_TAGS or bool(
            self.element.exhibit
        )


def extract_page_lines(html: str) -> list[Line]:
    """Return the text lines of a page with markup and boilerplate removed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    content_lines = list(parser.lines())
    comment_indices = set(_find_comment_lines(content_lines, parser.elements))
    content_lines = [
        line
        for i, line in enumerate(content_lines)
        if line.weight and i not in comment_indices
    ]
    first_h1 = next(
        (line for line in content_lines if line.element.block.tag == "h1"), None
    )
    headline = (
        _find_title_heading(content_lines, " ".join(parser.title.split())) or first_h1
    )
    lines = []
    for line in content_lines:
        if lines and line.n_box_edges > lines[-1].n_box_edges:
            lines += [Line()] * (line.n_edges - lines[-1].n_edges)
        lines.append(line._replace(is_headline=True) if line is headline else line)
    return lines


def _find_title_heading(lines: list[Line], title: str) -> Line | None:
    """Find the heading that best matches the title, since the first h1 may just be the site name."""
    headings = (
        line for line in lines if line.is_heading and 3 * len(line.text) >= len(title)
    )
    matches = (line for line in headings if line.text in title)
    return max(matches, key=lambda line: len(line.text), default=None)


def _find_comment_lines(lines: list[Line], elements: list[Element]) -> Iterator[int]:
    """Yield the indices of lines that belong to comment threads.

    A thread is a run of similar siblings, each starting with a byline, at the end of their parent.
    """
    line_ranges = {}
    for i, line in enumerate(lines):
        start, _ = line_ranges.get(line.element.block, (i, i))
        line_ranges[line.element.block] = start, i + 1
    threads = defaultdict(list)
    for element in reversed(elements):
        if element in line_ranges:
            start, end = line_ranges[element]
            parent_start, parent_end = line_ranges.get(element.parent, (start, end))
            line_ranges[element.parent] = min(start, parent_start), max(end, parent_end)
            if end - start > 1 and _has_byline(element, lines[start], lines[start + 1]):
                threads[element.kind].append((start, end))
    first_paragraph = next(
        (i for i, line in enumerate(lines) if line.weight > MAX_LABEL_CHARS), 0
    )
    for (parent, *_), posts in threads.items():
        start, end = posts[-1][0], line_ranges[parent][1]
        if (
            len(posts) > 1
            and start > first_paragraph
            and sum(b - a for a, b in posts) == end - start
        ):
            yield from range(start - lines[start - 1].is_heading, end)


def _has_byline(post: Element, first_line: Line, second_line: Line) -> bool:
    """Check whether ``first_line`` is a short label styled differently from ``second_line``.

    In a list, where ordinary steps also have labels, it must be a link, citation or timestamp.
    """
    first_element = first_line.element
    second_element = second_line.element
    if (
        post.holds_main
        or first_line.is_heading
        or len(first_line.text) > MAX_LABEL_CHARS
    ):
        return False
    if first_line.text[-1] in ".!?" or (first_element.tag, first_element.classes) == (
        second_element.tag,
        second_element.classes,
    ):
        return False
    if post.tag == "li":
        return first_element.in_link or first_element.tag in ("cite", "time")
    return post.tag in ("div", "article")


def _extract_boilerplate_keywords(identifiers: str) -> set[str]:
    """Return the words of classes and ids made up only of boilerplate, header or layout keywords.

    Names such as "has-sidebar" or "related-work" do not mark their element as boilerplate.
    """
    keywords = set()
    for identifier in identifiers.split():
        words = {
            word.lower()
            for word in _IDENTIFIER_WORD_PATTERN.findall(identifier)
            if not word[0].isdigit()
        }
        if not words - _BOILERPLATE_KEYWORDS - _HEADER_KEYWORDS - _LAYOUT_KEYWORDS:
            keywords |= words
    return keywords


def _get_drop_reason(tag: str, attributes: dict, identifiers: str) -> str | None:
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if (
        tag in _NON_TEXT_TAGS
        or is_hidden
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    ):
        return "unseen"
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return "furniture"
    # Skip keyword matching for headings, whose ids repeat their text.
    keywords = (
        set()
        if tag in _HEADING_TAGS or tag == "main"
        else _extract_boilerplate_keywords(identifiers)
    )
    if tag == "form" or keywords & _BOILERPLATE_KEYWORDS:
        return "named"
    if (
        tag == "header"
        or attributes.get("role") == "banner"
        or keywords & _HEADER_KEYWORDS
    ):
        return "header"
    return None


def _compute_block_weight(
    block: Element, fragments: list[tuple[Element, str]], n_chars: int
) -> int:
    """Return the number of non-link characters (at least 1), or 0 if the block is a menu.

    A menu is a non-prose block with high link density, or several links with only separators.
    """
    link_texts = [text.strip() for element, text in fragments if element.in_link]
    n_link_chars = sum(map(len, link_texts))
    is_prose = block.tag in _PROSE_TAGS or block.article and block.tag in ("td", "th")
    if not is_prose and n_link_chars > _MAX_LINK_DENSITY * n_chars:
        return 0
    if len(link_texts) > 1:
        non_link_text = "".join(
            text for element, text in fragments if not element.in_link
        )
        if non_link_text and not any(map(str.isalnum, non_link_text)):
            return 0
    return max(1, n_chars - n_link_chars)


class _BlockParser(HTMLParser):
    """Collects the text fragments of each block, tolerating unclosed and unmatched tags."""

    def __init__(self):
        super().__init__()
        self._stack = [Element("body")]
        self.elements: list[Element] = []
        self.title = ""
        self._n_open: Counter = Counter()
        self._n_edges = self._n_box_edges = 0
        self._blocks: dict[tuple[int, int], list[tuple[Element, str]]] = defaultdict(
            list
        )

    def lines(self) -> Iterator[Line]:
        """Yield a line for each block that is not boilerplate."""
        for element in self.elements:
            # Keep an element that contains the main content even if it has a name such as
            # "sidebar-left" or is a form wrapping the whole page. Keep an article's own header too.
            is_article_header = element.reason == "header" and (
                element.in_content or _ARTICLE_HEADER_PATTERN.search(element.classes)
            )
            is_exempt = element.holds_main and (
                element.reason == "named" or is_article_header
            )
            is_exempt = is_exempt or element.opens_article and is_article_header
            element.dropped = (
                element.parent.dropped or bool(element.reason) and not is_exempt
            )
        for boundary_counts, fragments in self._blocks.items():
            retained = [
                (element, text) for element, text in fragments if not element.dropped
            ]
            if text := " ".join("".join(text for _, text in retained).split()):
                first_element = next(
                    element for element, fragment in retained if fragment.strip()
                )
                yield Line(
                    text,
                    _compute_block_weight(first_element.block, retained, len(text)),
                    first_element,
                    *boundary_counts,
                )

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self._pass_edge(tag)
            while tag in _IMPLICITLY_CLOSED_BY.get(
                open_tag := self._stack[-1].block.tag, ()
            ):
                self._close(open_tag)
        elif tag == "a":
            self._close(tag)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = dict(attrs)
        identifiers = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        # Ignore classes and ids inside <pre>, where they are used for syntax highlighting.
        reason = _get_drop_reason(
            tag, attributes, "" if self._n_open["pre"] else identifiers
        )
        classes = attributes.get("class") or ""
        element = Element(tag, self._stack[-1], classes, reason, len(self.elements))
        self._stack.append(element)
        self.elements.append(element)
        self._n_open[tag] += 1
        if (
            tag in _HEADING_TAGS
            and element.article
            and not element.article.opens_article
        ):
            for ancestor in takewhile(
                lambda ancestor: ancestor.article, reversed(self._stack)
            ):
                ancestor.opens_article = True
        if tag in ("main", "h1") or attributes.get("role") == "main":
            while element and not element.holds_main:
                element.holds_main, element = True, element.parent

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            self._close(tag)
        else:
            self._pass_edge(tag)

    def handle_data(self, data: str) -> None:
        if self._stack[-1].tag == "title":
            self.title = self.title or data
        self._blocks[self._n_edges, self._n_box_edges].append((self._stack[-1], data))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![...]>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def _close(self, tag: str) -> None:
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            closed = self._stack.pop()
            closed.end = len(self.elements)
            self._n_open[closed.tag] -= 1
            self._pass_edge(closed.tag)

    def _pass_edge(self, tag: str) -> None:
        self._n_edges += tag in _BLOCK_TAGS
        self._n_box_edges += tag in _CONTAINER_TAGS
