"""Parse HTML into lines of text, stripping markup and boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Block elements that start a new line and act as layout containers when they hold other blocks.
LAYOUT_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header main menu nav "
    "section td".split()
)
# Block elements that only start a new line.
FLOW_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr "
    "legend li ol p pre summary table tbody tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Boilerplate is detected by tag name and by common keywords in the class, id or role attribute.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template "
    "video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer disqus foot footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

_BLOCK_TAGS = LAYOUT_TAGS | FLOW_TAGS
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?|(<?[^<]*+)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element, with its text length and whether its subtree has an `h1` or `main`."""

    name: str
    parent: Element | None
    suspect: bool = False
    characters: int = 0
    holds_headline: bool = False
    holds_blocks: bool = False
    # Set after parsing. `furniture` flags boilerplate; the others may refer to the element itself.
    furniture: bool = False
    container: Element | None = None
    article: Element | None = None
    main: Element | None = None


@dataclass(slots=True)
class Line:
    """A text block, with its link density and the element it starts in."""

    text: str
    link_share: float
    headline: bool
    element: Element


def extract_page_lines(html: str) -> list[Line]:
    """Return a page's text blocks in document order, excluding scripts, styles and boilerplate.

    Malformed HTML is accepted: unmatched end tags are ignored, and unclosed elements are closed
    with their parent.
    """
    parser = _PageParser()
    for _, end_tag_slash, tag, attributes, text in _TOKEN_PATTERN.findall(html):
        if text:
            parser.add_text(text)
        elif end_tag_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self.current = Element("", None)
        self.elements = [self.current]
        self.depth = Counter()
        self.blocks: list[list[tuple[str, Element, bool, bool]]] = [[]]
        self.after_break = False

    def add_text(self, text: str) -> None:
        if not text.isspace():
            self.current.characters += len(text)
            self.after_break = False
        self.blocks[-1].append(
            (text, self.current, self.depth["a"] > 0, self.depth["h1"] > 0)
        )

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # Treat a single <br> as whitespace and two in a row as a paragraph break.
            self.end_block() if self.after_break else self.add_text(" ")
            self.after_break = True
        elif tag in _BLOCK_TAGS:
            self.close("p")
            if tag == self.current.name and tag in ("li", "dd", "dt", "td", "th"):
                self.close(tag)
        elif tag == "a":
            self.close("a")
            if "href" not in attributes.lower():
                return
        if tag in VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            return
        in_content = self.depth["article"] > 0 or self.depth["main"] > 0
        maybe_boilerplate = _is_boilerplate(tag, attributes, in_content)
        self.current = Element(
            tag, self.current, maybe_boilerplate, holds_headline=tag in ("h1", "main")
        )
        self.elements.append(self.current)
        self.depth[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        target_depth = self.depth[tag] - 1
        while 0 <= target_depth < self.depth[tag]:
            self.depth[self.current.name] -= 1
            self.current = self.current.parent

    def end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def finish(self) -> list[Line]:
        root, *elements = self.elements
        for element in reversed(elements):
            parent = element.parent
            parent.characters += element.characters
            parent.holds_headline |= element.holds_headline
            parent.holds_blocks |= element.holds_blocks or element.name in _BLOCK_TAGS
        for element in elements:
            parent, tag = element.parent, element.name
            # An element with the headline and most of the text wraps the main content, even if it
            # looks like boilerplate (e.g. a form or a "with-sidebar" class).
            wraps_content = (
                element.holds_headline and 2 * element.characters > root.characters
            )
            element.furniture = (
                parent.furniture or element.suspect and not wraps_content
            )
            is_container = element.holds_blocks and tag in LAYOUT_TAGS
            element.container = element if is_container else parent.container
            element.article = parent.article or (element if tag == "article" else None)
            element.main = parent.main or (element if tag == "main" else None)
        return [line for block in self.blocks if (line := _block_to_line(block))]


def _is_boilerplate(tag: str, attributes: str, in_content: bool) -> bool:
    if tag in BOILERPLATE_TAGS or tag == "header" and not in_content:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for key, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        key, value = key.lower(), "".join(value_groups)
        if key in ("class", "id", "role"):
            words = {word.lower() for word in _NAME_WORD_PATTERN.findall(value)}
            if words & BOILERPLATE_KEYWORDS or "header" in words and not in_content:
                return True
        elif key == "hidden" or (key, value) == ("aria-hidden", "true"):
            return True
        elif key == "style" and _HIDDEN_STYLE_PATTERN.search(value):
            return True
    return False


def _block_to_line(block: list[tuple[str, Element, bool, bool]]) -> Line | None:
    spans = [
        (_unescape_html(text), *context)
        for text, *context in block
        if not context[0].furniture
    ]
    text = " ".join("".join(span[0] for span in spans).split())
    if not text:
        return None
    link_chars = sum(len(part.strip()) for part, _, in_link, _ in spans if in_link)
    # Count only alphanumerics, so that separators between links do not lower the link density.
    prose_chars = link_chars and sum(
        sum(map(str.isalnum, part)) for part, _, in_link, _ in spans if not in_link
    )
    _, element, _, is_headline = next(span for span in spans if span[0].strip())
    return Line(
        text,
        link_chars and link_chars / (link_chars + prose_chars),
        is_headline,
        element,
    )


def _unescape_html(text: str) -> str:
    """Decode character references, truncating numeric ones to stay within Python's digit limit."""
    return unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text)) if "&" in text else text
