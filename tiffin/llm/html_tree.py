"""Parse real-world HTML into an element tree, inferring the tags that the standard makes optional.

Parsing accepts any input and runs in linear time.
"""

import re
from dataclasses import dataclass, field
from html import unescape

# Elements nested deeper than this become siblings, as in browsers, so excessive nesting loses no text.
MAX_DEPTH = 100

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset(("td", "th"))
ROW_GROUP_TAGS = frozenset(("tbody", "tfoot", "thead"))
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr li main nav p pre search section summary table xmp".split()
    )
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, _SCOPE_TAGS | {"select"}),
    "optgroup": ({"optgroup"}, _SCOPE_TAGS | {"select"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS)),
}

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"""|[!?/][^>]*+>?)""",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REF = re.compile(r"&#\d{32,};?")


@dataclass
class Element:
    """An HTML element. ``children`` holds child elements and text nodes (plain strings)."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)


class Page:
    """A parsed page: the tree rooted at ``body``, the first ``title`` and the CSS source of its ``style_sheets``.

    ``html``, ``head`` and ``body`` tags are always implied, since head content is invisible wherever it appears.
    """

    def __init__(self, html: str):
        self.body = Element("body")
        self.title = None
        self.style_sheets = []
        self._open = [self.body]
        html = (
            html.removeprefix("\ufeff")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )
        position = 0
        while match := _MARKUP.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            tag = (match[2] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if match[1]:
                self._end(tag)
                continue
            self._start(tag, match[3])
            if tag in RAW_TEXT_TAGS and self._open[-1].tag == tag:
                end = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                self._add_raw_text(tag, html[position:end])
                position = end
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(_decode_char_refs(text))

    def _add_raw_text(self, tag: str, text: str) -> None:
        if tag == "title" and self.title is None and not self._find({"svg"}):
            self.title = " ".join(_decode_char_refs(text).split())
        elif tag == "style" and self._open[-1].attributes.get(
            "media", "all"
        ).lower() in ("", "all", "screen"):
            self.style_sheets.append(text)
        self._open[-1].children.append(
            _decode_char_refs(text) if tag == "textarea" else text
        )

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _TABLE_PART_TAGS and not self._make_room_in_table(tag):
            return
        if tag in BLOCK_TAGS:
            self._close(self._find({"p"}, _SCOPE_TAGS))
        if tag in _IMPLIED_END_TAGS:
            self._close(self._find(*_IMPLIED_END_TAGS[tag]))
        attribute_matches = reversed(_ATTRIBUTE.findall(raw_attributes))
        self._push(
            Element(
                tag,
                {name.lower(): "".join(value) for name, *value in attribute_matches},
            )
        )
        if tag in VOID_TAGS or (
            raw_attributes.endswith("/") and self._find({"math", "svg"})
        ):
            self._open.pop()

    def _make_room_in_table(self, tag: str) -> bool:
        """Close the open cell, row or row group, and add a cell's implied row. Return False outside a table."""
        table_depth = self._find({"table"})
        if table_depth:
            parent_tags = (
                ROW_GROUP_TAGS | {"tr"}
                if tag in CELL_TAGS
                else ROW_GROUP_TAGS if tag == "tr" else ()
            )
            self._close((self._find(parent_tags, {"table"}) or table_depth) + 1)
            if tag in CELL_TAGS and self._open[-1].tag != "tr":
                self._push(Element("tr"))
        return bool(table_depth)

    def _end(self, tag: str) -> None:
        stop_tags = (
            {"table"}
            if tag in _TABLE_PART_TAGS or tag == "table"
            else _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS
        )
        depth = self._find(HEADING_TAGS if tag in HEADING_TAGS else (tag,), stop_tags)
        if not depth:
            if tag in ("br", "p"):
                self._open[-1].children.append(Element(tag))
        elif (
            tag in BLOCK_TAGS
            or tag in _SCOPE_TAGS
            or tag in _TABLE_PART_TAGS
            or self._find(BLOCK_TAGS) < depth
        ):
            self._close(depth)
        else:
            # Close a misnested inline element without closing the blocks opened inside it.
            del self._open[depth]

    def _push(self, element: Element) -> None:
        del self._open[MAX_DEPTH:]
        self._open[-1].children.append(element)
        self._open.append(element)

    def _find(self, tags, stop_tags=()) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is found before ``stop_tags``."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in stop_tags:
                break
        return 0

    def _close(self, depth: int) -> None:
        if depth:
            del self._open[depth:]


def _decode_char_refs(text: str) -> str:
    """Decode character references. Overlong numeric ones are replaced first, as Python limits int parsing length."""
    return unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)) if "&" in text else text
