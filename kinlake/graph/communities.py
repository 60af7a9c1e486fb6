"""Community detection using the Louvain method (Blondel et al., 2008) with synchronous node updates."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from kinlake.functions.numbers import WIDE_INTEGER_TYPE, sum_or_zero
from kinlake.graph.components import compose_labels, contract_edges, assign_group_ids
from kinlake.graph.edges import degrees, canonicalize_edges, with_degrees
from kinlake.operators.joins import force_shuffle_join, skew_join
from kinlake.operators.rows import union_all
from kinlake.runtime import materialize

MIN_MODULARITY_GAIN = 0.01
# These two settings only control how work is distributed across rows and tasks; they do not affect the result.
TIES_PER_ROW = 1000
HUB_DEGREE = 50_000


def detect_communities(
    edges: DataFrame, min_gain: float = MIN_MODULARITY_GAIN
) -> DataFrame:
    """Group nodes into high-modularity communities, given distinct undirected edges."""
    levels = [force_shuffle_join(level) for level in community_levels(edges, min_gain)]
    return assign_group_ids(compose_labels(levels), "community")


def community_levels(
    edges: DataFrame, min_gain: float = MIN_MODULARITY_GAIN
) -> list[DataFrame]:
    """Return the community hierarchy: the first level maps ``id`` to ``label``, and each later one maps those labels.

    At each level, nodes move to neighbouring communities until the modularity gain no longer exceeds ``min_gain``.
    The communities then become the nodes of the next level. The algorithm stops when a level yields no gain or
    further merging cannot add ``min_gain``. Ties are broken by id hash, so the result is deterministic.
    """
    edges = materialize(
        canonicalize_edges(edges).withColumn("weight", lit(1).cast("bigint"))
    )
    graph = _CoarsenedGraph(
        degrees(edges), edges, total_degree=2.0 * max(edges.count(), 1)
    )
    levels = []
    while not levels or graph.gain_left() >= min_gain:
        labels, gain = graph.settle(min_gain)
        if not gain:
            return levels or [labels]
        levels.append(labels)
        graph = graph.coarsened(labels)
    return levels


class _CoarsenedGraph:
    """A weighted graph whose nodes represent groups of users; a node's ``degree`` is the sum of its users' degrees."""

    def __init__(self, nodes: DataFrame, edges: DataFrame, total_degree: float):
        self.nodes = materialize(nodes)
        self._edges = materialize(with_degrees(edges, force_shuffle_join(self.nodes)))
        self._total_degree = total_degree

    def settle(self, min_gain: float) -> tuple[DataFrame, float]:
        """Move nodes until the modularity converges; return the best labels and their modularity gain."""
        labels = self.nodes.withColumn("label", col("id"))
        up_sweep = self.move_nodes(
            labels.withColumn("volume", col("degree")), upward=True
        )
        initial_modularity = best_modularity = self._modularity_before(up_sweep)
        while True:
            down_sweep = self.move_nodes(self._with_volumes(up_sweep), upward=False)
            up_sweep = self.move_nodes(self._with_volumes(down_sweep), upward=True)
            modularity = self._modularity_before(up_sweep)
            previous_best = best_modularity
            if modularity > best_modularity:
                labels = down_sweep.select(*labels.columns)
                best_modularity = modularity
            if modularity <= previous_best + min_gain:
                return labels, best_modularity - initial_modularity

    def move_nodes(self, labels: DataFrame, upward: bool) -> DataFrame:
        """Move each node to the neighbouring community with the highest modularity gain.

        Two neighbours moving simultaneously would just swap communities, so each sweep allows moves in only one
        direction of the communities' hash order, and sweeps alternate direction. The result holds each node's new
        ``label``, the ``volume`` of its previous community and the weight of its edges ``inside`` that community.
        """

        def build_messages(adjacency: DataFrame) -> DataFrame:
            labelled = self._look_up(
                adjacency,
                labels.select(col("id").alias("src"), "label", "volume"),
                "src",
            )
            messages = labelled.select("src", "label", "volume", inline("ties"))
            return messages.withColumn("stays", col("src") == col("id")).drop("src")

        # One shuffle co-locates a node's messages. A hub has too many for one task, so they are aggregated in stages.
        moves = [
            self._choose(
                build_messages(self._ties.filter(~col("to_hubs"))).repartition("id"),
                upward,
            )
        ]
        if self._has_hubs:
            moves.append(
                self._choose(build_messages(self._ties.filter("to_hubs")), upward)
            )
        return materialize(union_all(moves))

    def coarsened(self, labels: DataFrame) -> _CoarsenedGraph:
        """Return the graph with each community contracted into a single node."""
        nodes = labels.groupBy(col("label").alias("id")).agg(
            F.sum("degree").alias("degree")
        )
        edges = contract_edges(self._edges, force_shuffle_join(labels))
        return _CoarsenedGraph(
            nodes,
            edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")),
            self._total_degree,
        )

    def gain_left(self) -> float:
        """Return an upper bound on the modularity gain from further merging: the sum of positive pairwise gains."""
        pair_gain = col("weight") - col("src_degree") / self._total_degree * col(
            "dst_degree"
        )
        return (
            2
            * self._edges.filter(pair_gain > 0).agg(sum_or_zero(pair_gain)).first()[0]
            / self._total_degree
        )

    @cached_property
    def _has_hubs(self) -> bool:
        return not self.nodes.filter(col("degree") > HUB_DEGREE).isEmpty()

    @cached_property
    def _ties(self) -> DataFrame:
        """Chunked adjacency lists per ``src``. A zero-weight self-loop makes a node's own community a candidate."""
        arcs = (
            self._edges.select("src", "src_degree", "dst", "dst_degree", "weight")
            .union(
                self._edges.select("dst", "dst_degree", "src", "src_degree", "weight")
            )
            .union(self.nodes.select("id", "degree", "id", "degree", lit(0)))
            .toDF("src", "src_degree", "id", "degree", "weight")
        )
        chunk_id = pmod(xxhash64("id"), ceil(col("src_degree") / TIES_PER_ROW)).alias(
            "part"
        )
        chunks = arcs.groupBy(
            "src", (col("degree") > HUB_DEGREE).alias("to_hubs"), chunk_id
        )
        return materialize(
            chunks.agg(
                collect_list(struct("id", "degree", "weight")).alias("ties")
            ).drop("part")
        )

    def _with_volumes(self, labels: DataFrame) -> DataFrame:
        volumes = labels.groupBy("label").agg(F.sum("degree").alias("volume"))
        return self._look_up(labels.select("id", "label"), volumes, "label")

    def _choose(self, messages: DataFrame, upward: bool) -> DataFrame:
        candidates = messages.groupBy("id", "degree", "label", "volume").agg(
            F.sum("weight").alias("weight"), F.max("stays").alias("stays")
        )
        is_current = col("stays")
        volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(
            0
        )
        gain = col("weight") - col("degree") / self._total_degree * volume_without_node
        best = F.max(struct(gain, is_current, xxhash64("label"), "label"))["label"]
        current, volume, weight = (
            F.max(when(is_current, col(name))) for name in ("label", "volume", "weight")
        )
        new_label = when(
            (xxhash64(best) > xxhash64(current)) == upward, best
        ).otherwise(current)
        by_node = candidates.groupBy("id", "degree")
        return by_node.agg(
            new_label.alias("label"), volume.alias("volume"), weight.alias("inside")
        )

    def _modularity_before(self, sweep: DataFrame) -> float:
        """Return the pre-sweep modularity without the constant intra-node edges. Integer sums keep it deterministic."""
        squared_volume_term = col("degree").cast(WIDE_INTEGER_TYPE) * col("volume")
        internal_weight, squared_volumes = sweep.agg(
            sum_or_zero("inside"), sum_or_zero(squared_volume_term)
        ).first()
        return (
            internal_weight / self._total_degree
            - float(squared_volumes) / self._total_degree**2
        )

    @staticmethod
    def _look_up(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        return skew_join(rows, force_shuffle_join(lookup_df), key)
