"""An HTML parser that builds a tree of block elements with text runs as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

TEXT_NODE_TAG = "#text"

# HTML element categories.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt
    ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
DOCUMENT_TAGS = frozenset("html head body".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements implicitly closed by each start tag. Any block element also closes an open paragraph or heading.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")


@dataclass
class Node:
    """An element or text node.

    ``names`` holds its identifying attribute values (class, id, etc.), and ``linked`` counts characters inside links.
    """

    tag: str
    parent: int
    depth: int
    names: str = ""
    text: str = ""
    linked: int = 0
    controls: int = 0


class PageTree:
    """A parsed page with its ``title`` and its ``nodes`` in document order, root first. Accepts any string as HTML.

    Text in scripts, styles, comments, hidden elements and form controls is skipped. Character references are
    decoded, and whitespace and line breaks within a text run are collapsed to a single space.
    """

    def __init__(self, html: str):
        self.title = ""
        self.nodes = [Node("body", -1, 0)]
        self._open: list[tuple[str, int, bool]] = [("body", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._linked = self._link_depth = 0

        position = 0
        while markup := MARKUP_PATTERN.search(html, position):
            self._text(html[position : markup.start()])
            position, (is_end_tag, name, raw_attributes) = markup.end(), markup.groups(
                ""
            )
            tag = name.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS:
                end_match = RAW_TEXT_END_PATTERNS[tag].search(html, position)
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _decode_entities(html[position : end_match.start()]).split()
                    )
                position = end_match.end()
            elif tag and tag not in DOCUMENT_TAGS:
                self._start(tag, raw_attributes)
        self._text(html[position:])
        self._finish_run()

    def _text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1][2]:
            self._run.append(_decode_entities(raw_text))
            self._linked += len(self._run[-1].strip()) if self._link_depth else 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        is_block = (
            not (tag in INLINE_TAGS or tag in NON_PROSE_TAGS or tag in VOID_TAGS)
            or tag == "hr"
        )
        while is_block and (
            (open_tag := self._open[-1][0]) == "p"
            or open_tag in HEADING_TAGS
            or open_tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close()

        _, parent, is_parent_hidden = self._open[-1]
        self.nodes[parent].controls += tag in FORM_CONTROL_TAGS
        is_hidden = (
            tag in NON_PROSE_TAGS
            or "hidden" in attributes
            or HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        if tag == "br":
            self._text(" ")
        elif tag == "hr":
            self._finish_run()
        elif tag in VOID_TAGS or (raw_attributes.endswith("/") and is_hidden):
            pass
        elif is_parent_hidden or is_hidden:
            self._push(tag, parent, True)
        elif is_block:
            self._finish_run()
            names = " ".join(
                attributes[name] for name in NAMING_ATTRIBUTES if name in attributes
            )
            self.nodes.append(Node(tag, parent, self.nodes[parent].depth + 1, names))
            self._push(tag, len(self.nodes) - 1, False)
        elif tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)

    def _end(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._open[-1][0] in HEADING_TAGS:
            self._close()
        elif self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "a":
            self._link_depth = 0
        elif tag in ("p", "br"):
            self._finish_run()

    def _push(self, tag: str, node_index: int, is_hidden: bool) -> None:
        self._open.append((tag, node_index, is_hidden))
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag, _, is_hidden = self._open[-1]
        if not is_hidden:
            self._finish_run()
        self._open.pop()
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _finish_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            parent = self._open[-1][1]
            self.nodes.append(
                Node(
                    TEXT_NODE_TAG,
                    parent,
                    self.nodes[parent].depth + 1,
                    "",
                    text,
                    min(self._linked, len(text)),
                )
            )
        self._run, self._linked = [], 0


def _decode_entities(raw_text: str) -> str:
    """Decode character references, first truncating overlong numeric ones to stay within Python's int digit limit."""
    return (
        unescape(OVERLONG_CHARREF_PATTERN.sub(r"&#\1", raw_text))
        if "&" in raw_text
        else raw_text
    )
