"""The k-core of an undirected graph, computed by iteratively removing (peeling) low-degree nodes."""

from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from kinlake.graph.components import (
    compose_labels,
    compute_component_labels,
    label_by_min_hash_neighbour,
    contract_edges,
    assign_group_ids,
)
from kinlake.graph.edges import add_reverse_edges, degrees, without_nodes
from kinlake.operators.joins import skew_join
from kinlake.runtime import materialize, get_shuffle_partitions

EDGES_PER_BLOCK = 200_000
SIMPLE_PEELING_PASSES = 2
MERGES_PER_PASS = 3


def find_k_core_components(edges: DataFrame, min_degree: int = 4) -> DataFrame:
    """Return the connected components of the k-core, with each member's degree in the core as ``partners``."""
    core_edges = find_k_core_edges(edges, min_degree)
    components = assign_group_ids(compute_component_labels(core_edges), "ring")
    return components.join(degrees(core_edges).toDF("user_id", "partners"), "user_id")


def find_k_core_edges(
    edges: DataFrame, min_degree: int, block_edges: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return the largest subgraph in which every node has at least ``min_degree`` edges.

    The first passes peel one layer each, which removes most of a social graph. The remaining removals can
    cascade over many more passes. Neighbouring nodes are therefore merged into growing blocks of at most
    ``block_edges`` edges, so that a task can propagate removals through a whole block in one pass.
    """
    blocks = None
    for iteration in count():
        edges = materialize(edges)
        nodes = materialize(degrees(edges))
        to_remove = nodes.filter(col("degree") < min_degree).select("id")
        if to_remove.isEmpty():
            return edges
        if iteration >= SIMPLE_PEELING_PASSES:
            singleton_blocks = nodes.withColumn("label", col("id"))
            blocks = (
                singleton_blocks
                if blocks is None
                else nodes.join(blocks.drop("degree"), "id")
            )
            for merge_round in range(MERGES_PER_PASS):
                blocks = materialize(
                    _merged(
                        blocks,
                        edges,
                        iteration * MERGES_PER_PASS + merge_round,
                        block_edges,
                    )
                )
            to_remove = materialize(
                to_remove.union(
                    _peel_within_blocks(edges, blocks, min_degree, block_edges)
                )
            )
        edges = without_nodes(edges, to_remove)


def _merged(
    blocks: DataFrame, edges: DataFrame, seed: int, block_edges: int
) -> DataFrame:
    """Merge neighbouring blocks where the result fits within ``block_edges``. A block's label is its smallest id."""
    labels = blocks.select("id", "label")
    targets = compose_labels(
        [labels, label_by_min_hash_neighbour(contract_edges(edges, labels), seed)]
    ).toDF("id", "wish")
    proposals = materialize(blocks.join(targets, "id"))
    merged = proposals.groupBy("wish").agg(
        when(F.sum("degree") <= block_edges, F.min("id")).alias("merged")
    )
    return skew_join(proposals, merged, "wish").select(
        "id", "degree", coalesce("merged", "label").alias("label")
    )


def _peel_within_blocks(
    edges: DataFrame, blocks: DataFrame, min_degree: int, block_edges: int
) -> DataFrame:
    """Return the nodes that must be removed even if every cross-block edge is retained."""
    arcs = add_reverse_edges(edges)
    for end in ("src", "dst"):
        arcs = skew_join(
            arcs,
            blocks.select("id", "degree", "label").toDF(
                end, f"{end}_degree", f"{end}_block"
            ),
            end,
        )

    def peel_bucket(table: pa.Table) -> pa.Table:
        neighbours, node_degrees = defaultdict(list), {}
        for src, dst, degree in zip(
            *(table[name].to_pylist() for name in ("src", "dst", "src_degree")),
            strict=True,
        ):
            neighbours[src].append(dst)
            node_degrees[src] = degree
        to_remove = [
            node for node, degree in node_degrees.items() if degree < min_degree
        ]
        for node in to_remove:
            for neighbour in neighbours[node]:
                node_degrees[neighbour] -= 1
                if node_degrees[neighbour] == min_degree - 1:
                    to_remove.append(neighbour)
        return pa.table({"id": pa.array(to_remove, pa.int64())})

    num_buckets = max(
        get_shuffle_partitions(edges.sparkSession), 2 * edges.count() // block_edges
    )
    bucket = pmod(xxhash64("src_block"), lit(num_buckets)).alias("share")
    intra_block_arcs = arcs.filter(col("src_block") == col("dst_block")).select(
        bucket, "src", "dst", "src_degree"
    )
    return intra_block_arcs.groupBy("share").applyInArrow(peel_bucket, "id bigint")
