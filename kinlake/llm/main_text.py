"""Main text extraction from web pages using a tree-structured conditional random field (CRF).

Each node is classified as boilerplate, an article wrapper, or content. Unary potentials come from the node's
features, and pairwise parent-child potentials depend on the child's tag. An upward and a downward pass of
sum-product message passing give exact marginals. Context therefore affects the result: a short paragraph
surrounded by content is kept, while a long comment inside a boilerplate container is dropped.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kinlake.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    make_batched_text_udf,
)
from kinlake.llm.learning import (
    Adam,
    Parameters,
    fit_on_sample,
    log_sum_exp,
    softmax,
    scatter_add_rows,
)
from kinlake.llm.page_features import extract_node_features
from kinlake.llm.page_tree import PageTree

BOILERPLATE, WRAPPER, CONTENT = STATES = range(3)

SAMPLE_PAGES, SAMPLE_BYTES = 1200, 8 << 20
MIN_PAGES_PER_FEATURE = 2
TRAINING_STEPS = 500
PAGES_PER_STEP = 24
LEARNING_RATE = 0.1
WEIGHT_DECAY = 0.002
FEATURE_DROPOUT = 0.1
EXTRACTION_BATCH_BYTES = 512 << 10


@dataclass(frozen=True)
class ContentModel:
    """A trained CRF: the feature vocabulary (name to 1-based index) and the learned weights."""

    features: Mapping[str, int]
    parameters: Parameters


def train_content_model(
    labelled: DataFrame,
    max_pages: int = SAMPLE_PAGES,
    max_bytes: int = SAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
) -> ContentModel:
    """Train on at most ``max_pages`` and ``max_bytes`` of ``html``, labelled with ``main_text`` (one block per line).

    Rows with a null in either column are ignored. A model trained on no pages extracts no content.
    """
    examples = labelled.select(col("html").alias("text"), "main_text").dropna()
    return ContentModel(
        **fit_on_sample(
            examples, lambda sample: _fit(sample, steps), max_pages, max_bytes
        )
    )


def extract_main_text(
    pages: DataFrame,
    model: ContentModel,
    threshold: float = 0.5,
    html_column: str = "html",
) -> DataFrame:
    """Add or replace the ``text`` column with each page's main text, without a shuffle.

    Blocks whose content marginal exceeds ``threshold`` are joined with a space in document order, with character
    references decoded and whitespace collapsed. The result is empty if the page is null or has no content.
    Pages are parsed in full regardless of length, depth or malformed markup. All rows and other columns are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        trees = [PageTree(html) for html in html_batch.to_pylist()]
        forest = Forest(trees, model.features)
        marginals, _ = sum_product(
            forest.parents, forest.levels, *forest.potentials(model.parameters)
        )
        is_content = iter((marginals[:, CONTENT] > threshold).tolist())
        texts = [
            " ".join(
                [node.text for node in tree.nodes if next(is_content) and node.text]
            )
            for tree in trees
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn(
        "text",
        make_batched_text_udf(
            extract_batch, "string", batch_bytes=EXTRACTION_BATCH_BYTES
        )(html_column),
    )


class Forest:
    """A batch of page trees flattened into arrays of ``parents``, ``levels`` (roots first) and feature indices."""

    def __init__(self, trees: Sequence[PageTree], vocabulary: Mapping[str, int]):
        tree_offsets = lengths_to_offsets([len(tree.nodes) for tree in trees]).tolist()
        self.parents = np.array(
            [
                offset + node.parent
                for offset, tree in zip(tree_offsets, trees)
                for node in tree.nodes
            ]
        )
        depths = np.array([node.depth for tree in trees for node in tree.nodes])
        by_depth = np.argsort(depths, kind="stable")
        self.levels = [
            by_depth[start:end]
            for start, end in pairwise(lengths_to_offsets(np.bincount(depths)))
        ]

        node_features = [
            names for tree in trees for names in extract_node_features(tree)
        ]
        self.features = np.array(
            [vocabulary.get(name, 0) for names in node_features for name in names]
        )
        self.counts = np.array([len(names) for names in node_features])
        self.firsts = lengths_to_offsets(self.counts)[:-1]
        self.tags = self.features[self.firsts]

    def potentials(
        self, parameters: Parameters, feature_mask: np.ndarray | float = 1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unary and pairwise (parent state, node state) log potentials for each node."""
        unary_potentials = np.add.reduceat(
            parameters["node"][self.features] * feature_mask, self.firsts
        )
        return (
            unary_potentials,
            parameters["edge"] + parameters["edge_by_tag"][self.tags],
        )


def sum_product(
    parents: np.ndarray,
    levels: Sequence[np.ndarray],
    unary_potentials: np.ndarray,
    pairwise_potentials: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute node marginals and joint parent-child marginals by belief propagation, one tree level at a time."""
    subtree_scores = unary_potentials.copy()
    joint = np.zeros_like(pairwise_potentials)
    for level in reversed(levels[1:]):
        scores = pairwise_potentials[level] + subtree_scores[level, None, :]
        messages = log_sum_exp(scores, axis=2)
        joint[level] = np.exp(scores - messages)
        np.add.at(subtree_scores, parents[level], messages[:, :, 0])
    marginals = softmax(subtree_scores, axis=1)
    for level in levels[1:]:
        joint[level] *= marginals[parents[level], :, None]
        marginals[level] = joint[level].sum(axis=1)
    return marginals, joint


def _derive_target_states(tree: PageTree, main_text: str) -> list[int]:
    """Derive a training label for each node from the expected main text.

    The smallest element containing all the main text is content, as are its descendants that contain any of it.
    Its ancestors are wrappers, and all other nodes are boilerplate.
    """
    target_blocks = {" ".join(line.split()) for line in main_text.split("\n")} - {""}
    match_counts = [int(node.text in target_blocks) for node in tree.nodes]
    nodes = tree.nodes
    for index in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[index].parent] += match_counts[index]
    states = [CONTENT if count else BOILERPLATE for count in match_counts]
    for node, count in zip(nodes[1:], match_counts[1:], strict=True):
        if 0 < count == match_counts[0] and not node.text:
            states[node.parent] = WRAPPER
    return states


def _fit(sample: pa.Table, steps: int) -> dict[str, Any]:
    """Fit the CRF by maximum likelihood. The loss gradient is the marginals minus the one-hot targets."""
    trees = [PageTree(html) for html in sample["text"].to_pylist()]
    doc_freqs = Counter(
        name
        for tree in trees
        for name in {name for names in extract_node_features(tree) for name in names}
    )
    frequent_features = sorted(
        name
        for name, freq in doc_freqs.items()
        if freq >= min(MIN_PAGES_PER_FEATURE, len(trees))
    )
    vocabulary = {name: index for index, name in enumerate(frequent_features, 1)}
    num_states = len(STATES)
    shapes = {
        "node": (len(vocabulary) + 1, num_states),
        "edge": (num_states, num_states),
        "edge_by_tag": (len(vocabulary) + 1, num_states, num_states),
    }
    parameters = {name: np.zeros(shape) for name, shape in shapes.items()}

    states = list(map(_derive_target_states, trees, sample["main_text"].to_pylist()))
    batch_slices = [
        slice(start, start + PAGES_PER_STEP)
        for start in range(0, len(trees), PAGES_PER_STEP)
    ]
    batches = [
        (
            Forest(trees[batch_slice], vocabulary),
            np.eye(num_states)[np.concatenate(states[batch_slice])],
        )
        for batch_slice in batch_slices
    ]
    rng = np.random.default_rng(0)
    optimizer = Adam(parameters, LEARNING_RATE, steps)
    for step in range(steps if batches else 0):
        forest, targets = batches[step % len(batches)]
        feature_mask = (rng.random((len(forest.features), 1)) >= FEATURE_DROPOUT) & (
            forest.features[:, None] > 0
        )
        marginals, joint = sum_product(
            forest.parents, forest.levels, *forest.potentials(parameters, feature_mask)
        )
        pairwise_gradients = (
            joint - targets[forest.parents, :, None] * targets[:, None, :]
        )
        pairwise_gradients[forest.levels[0]] = 0
        gradients = {
            "node": scatter_add_rows(
                forest.features,
                (marginals - targets)[lengths_to_segment_ids(forest.counts)]
                * feature_mask,
                len(vocabulary) + 1,
            ),
            "edge": pairwise_gradients.sum(axis=0),
            "edge_by_tag": scatter_add_rows(
                forest.tags, pairwise_gradients, len(vocabulary) + 1
            ),
        }
        batch_size = len(forest.levels[0])
        optimizer.step(
            {
                name: total / batch_size + WEIGHT_DECAY * parameters[name]
                for name, total in gradients.items()
            }
        )
    return {"features": vocabulary, "parameters": parameters}
