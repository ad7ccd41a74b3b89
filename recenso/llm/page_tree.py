"""Parse HTML into an element tree and a list of text blocks in linear time."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

# Tag categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup hr main menu "
    "nav ol section table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# A start tag implicitly closes an open element in the first set, unless one in the second set is open inside it.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = re.compile(rf"([^\s/=]++)\s*+({_VALUE})?")
# Matches a tag, comment or declaration. Unterminated ones match to the end of the input, which avoids rescans.
_MARKUP = re.compile(
    rf"<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=/]++|/(?!>)|{_VALUE})*+)(?P<empty>/?)>?"
    r"|<!--(?:-?>|(?s:.*?)(?:--!?>|\Z))|<[!?/][^>]*+>?"
)
# End tag patterns for raw text elements, whose content isn't parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?i)</{tag}[\s/>]|\Z") for tag in ("script", "style", "textarea")
}
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `parent` is an index into `Page.elements`, where each element precedes its descendants."""

    tag: str
    attributes: dict[str, str]
    parent: int
    visible: bool = True


@dataclass(slots=True)
class Block:
    """The text between two block boundaries. `owner` is the index of the innermost enclosing block element."""

    owner: int
    text: str
    linked_chars: int
    links: int


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    hidden_by_style = "display:none" in style or "visibility:hidden" in style
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): value[1:].strip().strip("\"'")
        for name, value in _ATTRIBUTE.findall(source)
    }


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating overlong numeric references so `int` accepts them. Invalid ones stay invalid."""
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class Page:
    """A page parsed leniently from any string: unclosed elements end with their parent, and unmatched end tags are ignored."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("body", {}, -1)]
        self.blocks: list[Block] = []
        self._open = [0]
        self._open_blocks = [0]
        self._open_by_tag = defaultdict(list)
        self._pieces: list[str] = []
        self._linked_chars = self._links = 0
        self._read(html)
        self._end_block()

    def _read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if not markup["tag"]:
                continue
            tag = markup["tag"].lower()
            if not markup["end"]:
                self._start(tag, _parse_attributes(markup["attributes"]))
            if markup["end"] or markup["empty"]:
                self._end_innermost(HEADING_TAGS if tag in HEADING_TAGS else [tag])
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        self._add_text(html[position:])

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in IMPLIED_END_TAGS:
            self._end_innermost(*IMPLIED_END_TAGS[tag])
        if (
            self.elements[self._open[-1]].visible
            or self.elements[self._open[-1]].tag == "p"
        ):
            if tag in BLOCK_TAGS:
                self._end_innermost({"p"})
            if tag in BLOCK_TAGS or tag == "br":
                self._end_block()
        parent = self._open[-1]
        # Skip anchors without an href: they aren't links and are often left unclosed.
        if tag not in VOID_TAGS and (tag != "a" or "href" in attributes):
            visible = (
                self.elements[parent].visible
                and tag not in NON_PROSE_TAGS
                and not _is_hidden(attributes)
            )
            self._open.append(len(self.elements))
            if tag in BLOCK_TAGS:
                self._open_blocks.append(len(self.elements))
            self._open_by_tag[tag].append(len(self.elements))
            self._links += tag == "a"
            self.elements.append(Element(tag, attributes, parent, visible))

    def _add_text(self, source: str) -> None:
        if source and self.elements[self._open[-1]].visible:
            self._pieces.append(text := _decode_entities(source))
            if self._open_by_tag["a"]:
                self._linked_chars += len(" ".join(text.split()))

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the index of the innermost open element matching `tags`, or 0. Cost is independent of nesting depth."""
        index = 0
        for open_indices in filter(None, map(self._open_by_tag.get, tags)):
            index = max(index, open_indices[-1])
        return index

    def _end_innermost(
        self, tags: Iterable[str], boundary_tags: Iterable[str] = ()
    ) -> None:
        """Close the innermost open element matching `tags` and its descendants, unless a boundary tag is open inside it."""
        index = self._innermost(tags)
        if not index or (boundary_tags and index < self._innermost(boundary_tags)):
            return
        while self._open[-1] >= index:
            element = self.elements[self._open.pop()]
            self._open_by_tag[element.tag].pop()
            if element.tag in BLOCK_TAGS:
                if element.visible:
                    self._end_block()
                self._open_blocks.pop()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(
                        self._open_blocks[-1],
                        text,
                        min(self._linked_chars, len(text)),
                        self._links,
                    )
                )
            self._pieces, self._linked_chars, self._links = [], 0, 0
