"""Extract the main text of web pages using composite text density.

Each node's density is its characters per tag, adjusted for its proportion of links. The article is
the container with the highest sum of child densities. The minimum density on the path from that
container to the body is the threshold for including additional content (Sun, Song and Liao, "DOM
based content extraction via text density", 2011). Comments and notices are as dense as articles, so
nodes that the markup identifies as boilerplate are excluded from the sums, and containers with the
headline are weighted higher.
"""

import math
import re
from itertools import groupby, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.html_tree import (
    BLOCKS,
    CONTAINERS,
    HEADINGS,
    TEXT_BLOCKS,
    Node,
    parse_html,
)
from salesmart.llm.tasks import apply_row_udf

# Elements that render no body text.
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template "
    "textarea title video".split()
)

# Tags, ARIA roles, and class or id keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar "
    "navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies copyright disqus foot footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply respond responses share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)

HEADLINE_WEIGHT = 3

# A headline container with at most this many characters acts as the heading of its next sibling.
HEADLINE_BOX_CHARS = 200

# Words indicating that a class describes a state, as in "has-sidebar", rather than the element.
_STATE_WORDS = frozenset("category has no tag with without".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each row's ``html`` into a ``text`` column, one block per line.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages produce empty text. Malformed markup is parsed much as in a browser.
    Rows are processed independently, so duplicates are preserved.
    """
    return pages.withColumn(
        "text", apply_row_udf(main_text, "string", F.make_valid_utf8("html"))
    )


def main_text(html: str | None) -> str:
    page = PageStats(parse_html(html or ""))
    text_nodes = [
        node for part in page.article_parts() for node in page.readable_texts(part)
    ]
    lines = (
        "".join(node.text for node in line)
        for _, line in groupby(text_nodes, lambda n: n.line)
    )
    return "\n".join(filter(None, (" ".join(line.split()) for line in lines)))


class PageStats:
    """Per-node counts and text densities for a page, stored in lists by node index."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.chars, self.link_chars, self.tags, self.links, self.titles = (
            [0] * len(nodes) for _ in range(5)
        )
        for node in reversed(nodes[1:]):
            self._count(node)
        self.density = [self._composite_density(index) for index in range(len(nodes))]

        self.density_sum = [0.0] * len(nodes)
        self.excluded = [False] * len(nodes)
        self.article: list[Node | None] = [None] * len(nodes)
        for node in nodes[1:]:
            index, parent_index = node.index, node.parent.index
            self.article[index] = (
                node if node.tag == "article" else self.article[parent_index]
            )
            self.excluded[index] = self.excluded[parent_index] or self._is_furniture(
                node
            )
            if not self.excluded[index]:
                self.density_sum[parent_index] += self.density[index]

    def article_parts(self) -> list[Node]:
        """Return the highest-scoring subtree and its continuations, in document order."""
        best = self._densest()
        path = [self.article[best.index] or best.block]
        while path[-1].parent:
            path.append(path[-1].parent)
        threshold = min(self.density[node.index] for node in path)

        parts = path[:1]
        for node in path[:-1]:
            siblings = node.parent.children
            included = [
                position
                for position, sibling in enumerate(siblings)
                if sibling is node or self._continues(node, sibling, threshold)
            ]
            node_pos = siblings.index(node)
            parts = [
                *siblings[included[0] : node_pos],
                *parts,
                *siblings[node_pos + 1 : included[-1] + 1],
            ]
        return parts

    def readable_texts(self, root: Node) -> list[Node]:
        """Return a subtree's text nodes, skipping boilerplate and nested link-heavy containers."""
        text_nodes, index = [], root.index
        while index < root.end:
            node = self.nodes[index]
            is_container = node is not root and (
                node.tag in CONTAINERS or node.tag in ("ul", "ol")
            )
            if (
                self.excluded[index]
                or is_container
                and self._is_links(node)
                and not self.titles[index]
            ):
                index = node.end
            else:
                text_nodes += [] if node.tag else [node]
                index += 1
        return text_nodes

    def _densest(self) -> Node:
        after_headline = self._under_headline()

        def score_node(node: Node) -> float:
            has_headline = self.titles[node.index] or node in after_headline
            return self.density_sum[node.index] * (
                HEADLINE_WEIGHT if has_headline else 1
            )

        best = max(
            (node for node in self.nodes if node.block.tag in CONTAINERS),
            key=score_node,
        )
        # The siblings of a very short article can make their shared wrapper outscore the article.
        while self.titles[best.index] and (children := self._shown_children(best)):
            if any(child.tag not in CONTAINERS for child in children):
                break
            best = max(children, key=score_node)
        return best

    def _under_headline(self) -> set[Node]:
        """Return the nodes of subtrees directly after a container with little but the headline."""
        after_headline = set()
        for node in self.nodes:
            if node.parent in after_headline:
                after_headline.add(node)
            children = self._shown_children(node) if self.titles[node.index] else ()
            for current, next_sibling in pairwise(children):
                is_headline = (
                    self.titles[current.index]
                    and self.chars[current.index] <= HEADLINE_BOX_CHARS
                )
                if is_headline and all(child.tag != "p" for child in current.children):
                    after_headline.add(next_sibling)
        return after_headline

    def _shown_children(self, node: Node) -> list[Node]:
        return [
            n
            for n in node.children
            if self.chars[n.index] and not self.excluded[n.index]
        ]

    def _count(self, node: Node) -> None:
        """Finalize a node's counts (children already included) and add them to its parent's."""
        index = node.index
        parent_index = node.parent.index
        if not node.tag:
            self.chars[index] = len(node.text.strip())
        elif _is_ignored(node):
            return
        elif node.tag == "a" and "href" in node.attributes:
            self.link_chars[index], self.links[index] = self.chars[index], 1
        self.titles[index] += node.tag in ("h1", "main")
        for counts in (self.chars, self.link_chars, self.tags, self.links, self.titles):
            counts[parent_index] += counts[index]
        self.tags[parent_index] += bool(node.tag)

    def _composite_density(self, index: int) -> float:
        chars = self.chars[index]
        link_chars = self.link_chars[index]
        tags = self.tags[index] or 1
        if not chars:
            return 0.0
        page_link_ratio = (self.link_chars[0] or 1) / (self.chars[0] or 1)
        link_weight = chars / (chars - link_chars or 1) * (link_chars or 1)
        base = math.log(link_weight + page_link_ratio * chars + math.e)
        inverse_link_density = (
            chars / (link_chars or 1) * tags / (self.links[index] or 1)
        )
        return chars / tags * math.log(inverse_link_density, base)

    def _is_furniture(self, node: Node) -> bool:
        if not node.tag or _is_ignored(node):
            return bool(node.tag)
        if node.tag in HEADINGS or not _is_marked_boilerplate(node):
            return False
        # Keep the article headline and full-page wrappers even if marked as boilerplate. Unlike a
        # headline, a site name is a link or a direct child of the body.
        index = node.index
        is_headline = (
            self.article[index] or node.parent.parent and not self.links[index]
        )
        wraps_page = 2 * self.chars[index] > self.chars[0] and node.tag != "header"
        return not (self.titles[index] and (is_headline or wraps_page))

    def _is_links(self, node: Node) -> bool:
        return 3 * self.link_chars[node.index] > 2 * self.chars[node.index]

    def _continues(self, node: Node, sibling: Node, threshold: float) -> bool:
        """Check whether a sibling of the article node or of an ancestor is part of the article."""
        index = sibling.index
        if self.excluded[index] or not self.chars[index] or self._is_links(sibling):
            return False
        is_dense = self.density[index] >= threshold
        is_nested = node.parent.parent is not None
        if self.titles[index] and index < node.index and not self.titles[node.index]:
            return is_nested or sibling.tag == "h1"
        if sibling.tag in TEXT_BLOCKS or sibling.tag not in BLOCKS:
            return (
                node.tag != "article"
                and is_nested
                and (is_dense or sibling.tag in TEXT_BLOCKS)
            )
        if _node_signature(sibling) != _node_signature(node):
            return False
        if self.titles[node.index] and node.tag != "section":
            # A container with its own headline is only extended by dense, multi-paragraph siblings.
            return is_dense and sum(child.tag == "p" for child in sibling.children) > 1
        return is_dense or node.tag == "section" or "class" in node.attributes


def _node_signature(node: Node) -> tuple:
    """Return the tag and class (or id) shared by an article's parts. Section ids may differ."""
    name = node.attributes.get("class") or (
        node.tag != "section" and node.attributes.get("id")
    )
    return node.tag, name


def _is_ignored(node: Node) -> bool:
    hidden = "hidden" in node.attributes or _HIDDEN_STYLE_PATTERN.search(
        node.attributes.get("style") or ""
    )
    return node.tag in IGNORED_TAGS or bool(hidden)


def _is_marked_boilerplate(node: Node) -> bool:
    if node.tag in BOILERPLATE_TAGS or node.attributes.get("role") in BOILERPLATE_ROLES:
        return True
    for (
        name
    ) in f"{node.attributes.get('class') or ''} {node.attributes.get('id') or ''}".split():
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        if words & BOILERPLATE_WORDS and not words & _STATE_WORDS:
            return True
    return False
