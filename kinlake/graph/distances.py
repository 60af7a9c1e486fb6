"""Shortest friendship paths, using breadth-first search (BFS) with path doubling on sparse graphs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, lit

from kinlake.functions.numbers import sum_or_zero
from kinlake.graph.components import compute_component_labels
from kinlake.graph.edges import add_reverse_edges, degrees, without_nodes
from kinlake.operators.joins import broadcast_if_small, skew_join
from kinlake.operators.ranking import first_per_key
from kinlake.operators.rows import union_all
from kinlake.runtime import checkpoint, materialize

# Prune the graph once the visited nodes outnumber the frontier by this factor.
SHRINK_FACTOR = 8

# Join budget for path doubling, in path pairs per remaining edge. It grows with the search depth, up to a cap.
PAIRS_PER_HOP, MOST_PAIRS = 4, 512


@dataclass(frozen=True)
class _BfsLayer:
    """The nodes reached in one BFS step. Those at the full ``depth`` form the frontier of the next step."""

    nodes: DataFrame
    depth: int
    size: int
    frontier_size: int

    @classmethod
    def stored(cls, nodes: DataFrame, depth: int) -> _BfsLayer:
        nodes = checkpoint(nodes)
        return cls(
            nodes, depth, *nodes.agg(count("*"), count_if(col("hops") == depth)).first()
        )

    def frontier(self) -> _BfsLayer:
        return _BfsLayer(
            self.nodes.filter(col("hops") == self.depth),
            self.depth,
            self.frontier_size,
            self.frontier_size,
        )


def find_max_degree_node(edges: DataFrame) -> DataFrame:
    """Return the ``id`` with the highest degree, breaking ties by smallest id; empty if there are no edges."""
    return degrees(edges).orderBy(desc("degree"), "id").limit(1).select("id")


def compute_shortest_paths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distance in ``hops`` and the predecessor of each node reachable from a source via undirected edges.

    ``via_user_id`` is the smallest neighbour id that is one hop closer. Social graphs have a few huge BFS levels and
    a long sparse tail. Once the frontier is small, visited and unreachable nodes are pruned. If the remaining graph
    is sparse enough for its size, its paths are doubled in length so that long chains take few iterations.
    Otherwise, pruning is deferred until the search is twice as deep.
    """
    paths = add_reverse_edges(edges).withColumns({"length": lit(1), "via": col("src")})
    stride = 1
    start_nodes = sources.select(
        "id", lit(0).alias("hops"), lit(None).cast("bigint").alias("via")
    )
    finalized, layers, next_prune_depth = (
        [],
        [_BfsLayer.stored(start_nodes, depth=0)],
        0,
    )
    while (current := layers[-1]).frontier_size:
        if (
            current.depth >= next_prune_depth
            and current.frontier_size * SHRINK_FACTOR
            < sum(layer.size for layer in layers)
        ):
            visited = union_all(layer.nodes for layer in layers).filter(
                col("hops") < current.depth
            )
            paths, layers = materialize(without_nodes(paths, visited)), [
                current.frontier()
            ]
            if not finalized:
                paths = materialize(_filter_reachable_paths(paths, layers[0].nodes))
            finalized.append(visited)
            if _estimate_doubling_cost(paths, stride) <= min(
                PAIRS_PER_HOP * current.depth, MOST_PAIRS
            ):
                paths = materialize(_double_paths(paths, stride))
                stride = 2 * stride
            else:
                next_prune_depth = 2 * current.depth
        layers.append(
            _BfsLayer.stored(_advance(paths, layers[-2:]), current.depth + stride)
        )
    return union_all([*finalized, *(layer.nodes for layer in layers)]).toDF(
        "user_id", "hops", "via_user_id"
    )


def _advance(paths: DataFrame, recent_layers: Sequence[_BfsLayer]) -> DataFrame:
    """Expand the frontier along all paths. A path back to a visited node can only end in the last two layers."""
    frontier = recent_layers[-1].frontier()
    frontier_nodes = broadcast_if_small(
        frontier.nodes.select(col("id").alias("src"), "hops"), frontier.size
    )
    candidates = skew_join(paths, frontier_nodes, "src").select(
        col("dst").alias("id"), (col("hops") + col("length")).alias("hops"), "via"
    )
    shortest = first_per_key(
        union_all([candidates, *(layer.nodes for layer in recent_layers)]),
        ["id"],
        ["hops", "via"],
    )
    return shortest.filter(col("hops") > frontier.depth)


def _double_paths(paths: DataFrame, stride: int) -> DataFrame:
    """Extend the shortest paths of up to ``stride`` hops to those of up to ``2 * stride`` hops."""
    prefixes = paths.filter(col("length") == stride).select(
        "src", col("dst").alias("middle")
    )
    joined = skew_join(
        prefixes, paths.withColumnRenamed("src", "middle"), "middle"
    ).drop("middle")
    extended = joined.filter(col("src") != col("dst")).withColumn(
        "length", col("length") + stride
    )
    return first_per_key(
        union_all([paths, extended]), ["src", "dst"], ["length", "via"]
    )


def _estimate_doubling_cost(paths: DataFrame, stride: int) -> float:
    """Estimate the path pairs to join per edge. Paths are symmetric, so outgoing counts equal incoming counts."""
    pairs = count_if(col("length") == stride).cast("double") * count("*")
    per_node = paths.groupBy("src").agg(
        pairs.alias("pairs"), count_if(col("length") == 1).alias("edges")
    )
    pair_count, edge_count = per_node.agg(
        sum_or_zero("pairs"), sum_or_zero("edges")
    ).first()
    return pair_count / max(edge_count, 1)


def _filter_reachable_paths(paths: DataFrame, frontier: DataFrame) -> DataFrame:
    """Keep only the paths in connected components that contain a frontier node."""
    labels = materialize(
        compute_component_labels(
            paths.filter(col("src") < col("dst")).select("src", "dst")
        )
    )
    reachable_labels = (
        labels.join(frontier, "id", "left_semi").select("label").distinct()
    )
    reachable_nodes = skew_join(labels, reachable_labels, "label", "left_semi").select(
        col("id").alias("src")
    )
    return skew_join(paths, reachable_nodes, "src", "left_semi")
