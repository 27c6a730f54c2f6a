"""Lenient HTML parser that stores the tree as a flat list in document order to avoid recursion."""

import re
from collections import Counter
from html.parser import HTMLParser

# HTML elements grouped by layout type. All other elements are inline.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hr li ol p pre summary ul".split()
)
CONTAINERS = frozenset(
    "article aside body center details dialog div fieldset footer form header hgroup main menu nav "
    "section td".split()
)
BLOCKS = TEXT_BLOCKS | CONTAINERS | frozenset("table tbody tfoot th thead tr".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# These tags are skipped because every page gets a single synthetic body node.
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
_MARKED_SECTION_PATTERN = re.compile(r"<!\[(?!CDATA\[)")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class Node:
    """An element, or a text node if ``tag`` is empty. Its subtree is ``nodes[index:end]``."""

    def __init__(
        self, index: int, parent: "Node | None", tag: str, attributes: dict, text: str
    ):
        self.index = index
        self.end = index + 1
        self.parent = parent
        self.tag = tag
        self.attributes = attributes
        self.text = text
        self.children: list[Node] = []
        self.block = self if tag in BLOCKS else parent.block
        self.line = 0


def parse_html(html: str) -> list[Node]:
    """Return the body and its descendants. Text nodes in the same inline run share a ``line``."""
    builder = _TreeBuilder()
    # HTMLParser fails on these two patterns, which browsers treat as a comment and as U+FFFD.
    builder.feed(
        _OVERLONG_CHARREF_PATTERN.sub("�", _MARKED_SECTION_PATTERN.sub("<! [", html))
    )
    builder.close()
    for node in reversed(builder.nodes[1:]):
        node.parent.end = max(node.parent.end, node.end)
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(0, None, "body", {}, "")]
        self._current = self.nodes[0]
        self._open = Counter()
        self._line = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCKS:
            while (open_block := self._current.block.tag) in {
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            }:
                self.handle_endtag(open_block)
        elif tag == "a":
            self.handle_endtag(tag)
        self._line += tag in BLOCKS or tag == "br"
        node = self._add(tag, dict(attrs), "")
        if tag not in VOID_TAGS:
            self._current = node
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            closed_node, self._current = self._current, self._current.parent
            self._open[closed_node.tag] -= 1
            self._line += closed_node.tag in BLOCKS
            if closed_node.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        self._add("", {}, data).line = self._line

    def _add(self, tag: str, attributes: dict, text: str) -> Node:
        node = Node(len(self.nodes), self._current, tag, attributes, text)
        self.nodes.append(node)
        self._current.children.append(node)
        return node
