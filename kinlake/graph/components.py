"""Connected components of undirected graphs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from kinlake.graph.edges import canonicalize_edges
from kinlake.operators.joins import force_shuffle_join, skew_join
from kinlake.runtime import checkpoint, materialize


def compute_component_labels(edges: DataFrame) -> DataFrame:
    """Assign an arbitrary but deterministic component ``label`` to every ``id`` that has an edge.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the member of its
    neighbourhood with the lowest hash until no edges remain. Any graph, including a long chain, shrinks by a
    constant factor per iteration on average, so few iterations are needed and each is cheaper than the last.
    """
    levels = []
    while not levels or not edges.isEmpty():
        levels.append(checkpoint(label_by_min_hash_neighbour(edges, seed=len(levels))))
        edges = materialize(contract_edges(edges, levels[-1]).distinct())
    return compose_labels(levels)


def label_by_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label every ``id`` that has an edge with the lowest-hash node among itself and its neighbours."""
    salt = lit(seed)
    min_hash_node = when(
        xxhash64("src", salt) < xxhash64("dst", salt), col("src")
    ).otherwise(col("dst"))
    candidates = edges.select(
        explode(array("src", "dst")).alias("id"), min_hash_node.alias("label")
    )
    return candidates.groupBy("id").agg(
        min_by("label", xxhash64("label", salt)).alias("label")
    )


def contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``label`` and drop the resulting self-loops."""
    for endpoint in ("src", "dst"):
        labelled = skew_join(
            edges, labels.select(col("id").alias(endpoint), "label"), endpoint
        )
        edges = labelled.drop(endpoint).withColumnRenamed("label", endpoint)
    return canonicalize_edges(edges.filter(col("src") != col("dst")))


def compose_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each ``id`` in the first level to its final label, joining the smallest levels first."""

    def resolve_labels(coarser: DataFrame, finer: DataFrame) -> DataFrame:
        mapping = coarser.toDF("label", "final")
        return skew_join(finer, mapping, "label", "left").select(
            "id", coalesce("final", "label").alias("label")
        )

    return reduce(
        resolve_labels, reversed([level.select("id", "label") for level in levels])
    )


def assign_group_ids(labels: DataFrame, prefix: str) -> DataFrame:
    """Return each ``user_id`` with its label group's smallest id (``<prefix>_id``) and size (``<prefix>_size``)."""
    labels = checkpoint(labels)
    groups = labels.groupBy("label").agg(
        F.min("id").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return (
        skew_join(labels, force_shuffle_join(groups), "label")
        .drop("label")
        .withColumnRenamed("id", "user_id")
    )


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's connected component; an isolated node forms its own component."""
    labelled = nodes.join(compute_component_labels(materialize(edges)), "id", "left")
    return assign_group_ids(
        labelled.select("id", coalesce("label", "id").alias("label")), "component"
    )
