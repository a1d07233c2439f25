"""Split HTML, including malformed HTML, into blocks of visible text in linear time."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Zones inferred from the markup, from least (boilerplate) to most likely to be the article.
FURNITURE, FORM, UNMARKED, MAIN, ARTICLE = range(5)

# Void elements, elements that structure prose, and page layout containers.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
PROSE_TAGS = frozenset(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p "
    "pre summary tbody tfoot thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav "
    "section table td th".split()
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS
OPTIONAL_END_TAGS = frozenset("dd dt li td th".split())

# Tags, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg template "
    "video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe".split()
)

MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*+>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
# Class names such as has-sidebar or tag-social describe the article rather than boilerplate.
MODIFIER = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*")
# A secondary class such as sidebar-left or comments-open describes the page layout, not the
# element's role. Treating it as a boilerplate marker would drop the whole article.
_LAYOUT_COMPONENT = "(?:comments|footer|header|menu|nav|navbar|sidebar)"
_LAYOUT_STATE = "(?:closed|collapsed|disabled|enabled|fixed|left|open|right|sticky)"
LAYOUT_CLASS = re.compile(
    rf"(?<=\S)\s++(?:{_LAYOUT_COMPONENT}[-_]++{_LAYOUT_STATE}|{_LAYOUT_STATE}[-_]++{_LAYOUT_COMPONENT})(?!\S)"
)
LETTERS = re.compile(r"[a-z]+")
# Eight digits already exceed the Unicode range, and int() raises on thousands of digits.
LONG_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")

BLOCKS_SCHEMA = (
    "blocks array<struct<text: string, style: int, container: int, zone: byte>>"
)


class _Element(NamedTuple):
    tag: str
    block_tag: str
    style: int
    container: int
    zone: int


def split_blocks(html: str) -> list[tuple[str, int, int, int]]:
    """Return the page's text blocks in document order, matching `BLOCKS_SCHEMA`.

    ``text`` has its character references decoded and its whitespace collapsed. ``style`` is a
    hash of the enclosing element's tag and class, stable across pages with the same template.
    ``container`` identifies that element within the page; plain paragraphs, headings and lists
    inherit it from their parent. Unmarked blocks with high link density count as boilerplate.
    """
    parser = _PageParser()
    leading_text, *parts = MARKUP.split(html)
    parser.add_text(leading_text)
    for _, slash, tag, attributes, text in zip(*[iter(parts)] * 5):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _PageParser:
    """Accumulates text blocks while tracking the stack of open elements."""

    def __init__(self) -> None:
        self.blocks: list[tuple[str, int, int, int]] = []
        self._stack = [_Element("", "", 0, 0, UNMARKED)]
        self._open: Counter[str] = Counter()
        self._containers = 0
        self._texts: list[str] = []
        self._owner = self._stack[0]
        self._linked_chars = 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if tag != "br":
                self._pop("p")
            if tag in OPTIONAL_END_TAGS and self._stack[-1].block_tag == tag:
                self._pop(tag)
        if tag in VOID_TAGS or attributes.endswith((" /", '"/')) or attributes == "/":
            return
        _, block_tag, style, container, zone = self._stack[-1]
        attr_map = {m[0]: "".join(m[1:]) for m in ATTRIBUTE.findall(attributes.lower())}
        if tag in BLOCK_TAGS:
            block_tag = tag
            if tag in CONTAINER_TAGS or "class" in attr_map:
                class_prefix = LETTERS.findall(attr_map.get("class", ""))[:1]
                style = crc32(" ".join([tag, *class_prefix]).encode()) >> 1
                container = self._containers = self._containers + 1
        elif tag == "a" and "href" not in attr_map:
            return
        self._stack.append(
            _Element(
                tag, block_tag, style, container, _classify_zone(tag, attr_map, zone)
            )
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._pop(tag)

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if self._texts and min(element.zone, UNMARKED) != min(
            self._owner.zone, UNMARKED
        ):
            # Exclude inline boilerplate, such as a button, from the surrounding prose.
            if element.zone < self._owner.zone or text.isspace():
                return
            self._texts, self._linked_chars = [], 0
        if not self._texts:
            self._owner = element
        if "&" in text:
            text = unescape(LONG_CHAR_REFERENCE.sub(r"&#\1", text))
        self._texts.append(text)
        if self._open["a"]:
            self._linked_chars += sum(map(str.isalnum, text))

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            _, _, style, container, zone = self._owner
            if (
                zone == UNMARKED
                and self._linked_chars
                and self._owner.block_tag != "h1"
            ):
                if self._linked_chars >= 0.8 * sum(map(str.isalnum, text)):
                    zone = FURNITURE
            self.blocks.append((text, style, container, zone))
        self._texts, self._linked_chars = [], 0

    def _pop(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and all its descendants."""
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            self._open[self._stack.pop().tag] -= 1


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: int) -> int:
    """Determine an element's zone from its tag, attributes and ``parent_zone``."""
    markers = {tag} & BOILERPLATE_TAGS
    if attributes:
        style = attributes.get("style", "").replace(" ", "")
        if "hidden" in attributes or "display:none" in style:
            return FURNITURE
        if tag not in ("html", "body"):
            # A heading's id is generated from its text, so it does not indicate its role.
            role_attrs = ("role",) if tag in PROSE_TAGS else ("id", "role")
            classes = LAYOUT_CLASS.sub("", attributes.get("class", ""))
            names = " ".join(
                [classes, *(attributes.get(attr, "") for attr in role_attrs)]
            )
            markers |= BOILERPLATE_KEYWORDS.intersection(
                LETTERS.findall(MODIFIER.sub("", names))
            )
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, MAIN)
    # A header inside the main content holds the headline, so it is not boilerplate.
    if parent_zone == FURNITURE or markers - (
        {"header"} if parent_zone >= MAIN else set()
    ):
        return FURNITURE
    if tag == "article" or attributes.get("itemprop") == "articlebody":
        return ARTICLE
    return FORM if tag == "form" else parent_zone
