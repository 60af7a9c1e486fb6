"""Feature extraction for page tree nodes. Training determines which features indicate main content."""

import re
from collections import Counter

from kinlake.llm.page_tree import HEADING_TAGS, TEXT_NODE_TAG, Node, PageTree

NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
STEM_LENGTH = 6
LABEL_TEXT, SHORT_TEXT = 30, 300

# Phrases commonly found in the boilerplate around an article.
BOILERPLATE_PATTERN = re.compile(
    r"©|copyright|rights reserved|cookie|privacy|advert|sponsor|subscribe|newsletter|sign in|sign up|log in"
    r"|comment|reply|wrote|says|share|related|read more|popular"
)
PARAGRAPH_TAGS = frozenset({"p", "pre", "blockquote"})
BOILERPLATE_TAGS = frozenset({"nav", "aside", "footer"})


def extract_node_features(page: PageTree) -> list[list[str]]:
    """Return the feature names for each node, with the tag feature first."""
    layout = _LayoutStats(page)
    return [layout.features(index) for index in range(len(page.nodes))]


class _LayoutStats:
    """Subtree aggregates for each node, plus two reference nodes: the headline and the element with the most prose."""

    def __init__(self, page: PageTree):
        self._nodes = nodes = page.nodes
        self._size = [len(node.text) for node in nodes]
        self._linked = [node.linked for node in nodes]
        self._controls = [node.controls for node in nodes]
        self._blocks = [int(node.tag == TEXT_NODE_TAG) for node in nodes]
        self._last = list(range(len(nodes)))
        self._first_text = list(range(len(nodes)))
        for index in range(len(nodes) - 1, 0, -1):
            parent = nodes[index].parent
            for totals in (self._size, self._linked, self._controls, self._blocks):
                totals[parent] += totals[index]
            self._last[parent] = max(self._last[parent], self._last[index])
            if self._size[index]:
                self._first_text[parent] = self._first_text[index]

        in_boilerplate = [False] * len(nodes)
        prose_scores = [0] * len(nodes)
        headings = []
        for index, node in enumerate(nodes[1:], 1):
            in_boilerplate[index] = (
                in_boilerplate[node.parent] or node.tag in BOILERPLATE_TAGS
            )
            if in_boilerplate[index]:
                continue
            if node.tag == TEXT_NODE_TAG and nodes[node.parent].tag in HEADING_TAGS:
                headings.append(node)
            elif node.tag in PARAGRAPH_TAGS or self._last[index] == index + 1:
                prose_scores[node.parent] += self._unlinked(index) * (
                    2 if node.tag in PARAGRAPH_TAGS else 1
                )
        self._headline = _headline(page, headings)
        self._densest = prose_scores.index(max(prose_scores))
        self._twins = Counter(map(_get_sibling_signature, nodes))

    def features(self, index: int) -> list[str]:
        """Return a node's feature names. Most are crossed with the node type: text, single block or group of blocks."""
        nodes = self._nodes
        node = self._nodes[index]
        size = self._size[index]
        node_type = (
            "text"
            if node.tag == TEXT_NODE_TAG
            else "block" if self._blocks[index] <= 1 else "group"
        )
        headline_relation = self._relation(index, self._headline)
        feature_names = [
            f"tag={node.tag}",
            f"tags={nodes[node.parent].tag if index else ''}/{node.tag}",
            f"size={node_type}/{min(size.bit_length(), 12)}",
            f"links={node_type}/{-(-4 * self._linked[index] // max(size, 1))}",
            f"share={node_type}/{4 * self._unlinked(index) // max(self._unlinked(0), 1)}",
            f"headline={node_type}/{headline_relation}",
            f"densest={node_type}/{self._relation(index, self._densest)}",
        ]
        if node.tag != TEXT_NODE_TAG:
            stems = {
                word.lower().rstrip("s")[:STEM_LENGTH]
                for word in NAME_WORD_PATTERN.findall(node.names)
            }
            feature_names += [
                f"place={node.tag}/{bool(node.names)}/{headline_relation}",
                f"twins={node_type}/{node.tag}/{min(self._twins[_get_sibling_signature(node)], 3)}",
                f"controls={node_type}/{min(self._controls[index], 2)}",
                *(f"name={stem}" for stem in sorted(stems)),
            ]
        elif size < SHORT_TEXT:
            feature_names += [
                f"cue={cue}"
                for cue in sorted(set(BOILERPLATE_PATTERN.findall(node.text.lower())))
            ]
        if node_type == "group":
            first_text_node = nodes[self._first_text[index]]
            feature_names += [
                f"opens={nodes[first_text_node.parent].tag}/{len(first_text_node.text) < LABEL_TEXT}/{first_text_node.linked > 0}",
                f"block_size={min((size // self._blocks[index]).bit_length(), 10)}",
            ]
        return feature_names

    def _unlinked(self, index: int) -> int:
        return self._size[index] - self._linked[index]

    def _relation(self, index: int, reference_index: int | None) -> str:
        """Classify a node's position relative to a reference node.

        ``beside`` means a following sibling of the reference node or of one of its ancestors.
        """
        if reference_index is None:
            return "none"
        if index <= reference_index:
            return (
                "is"
                if index == reference_index
                else "holds" if reference_index <= self._last[index] else "before"
            )
        if index <= self._last[reference_index]:
            return "inside"
        if self._nodes[index].parent > reference_index:
            return "after"
        return f"beside{min(self._nodes[reference_index].depth - self._nodes[index].depth, 2)}"


def _get_sibling_signature(node: Node) -> tuple[int, str, str]:
    """Return a grouping key shared by siblings generated from the same template."""
    return node.parent, node.tag, node.names.partition(" ")[0]


def _headline(page: PageTree, heading_texts: list[Node]) -> int | None:
    """Return the index of the first heading matching most of the page title, or else the first ``h1`` without links."""

    def matches_title(text: str) -> bool:
        return (
            bool(page.title)
            and 2 * len(text) > len(page.title)
            and (text in page.title or page.title[:20] in text)
        )

    title_matches = [node for node in heading_texts if matches_title(node.text)]
    unlinked_h1_texts = [
        node
        for node in heading_texts
        if page.nodes[node.parent].tag == "h1" and not node.linked
    ]
    return next((node.parent for node in title_matches + unlinked_h1_texts), None)
