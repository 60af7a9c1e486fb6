"""PageRank by power iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
)

from kinlake.functions.numbers import sum_or_zero
from kinlake.operators.joins import skew_join
from kinlake.runtime import checkpoint, get_shuffle_partitions


def pagerank(
    nodes: DataFrame,
    links: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = 50_000,
) -> DataFrame:
    """Compute each node's ``score`` and number of ``followers`` from distinct directed links. Scores sum to 1.

    Each score is a base score shared by all nodes plus the damped inflow from the node's incoming links. The base
    accounts for random jumps and dangling nodes, and is derived from the scores summing to 1. Each iteration
    therefore only shuffles the inflows; the links are partitioned once and never reshuffled.
    """
    nodes = checkpoint(nodes)
    links = checkpoint(links)
    node_count = max(nodes.count(), 1)
    inflow = coalesce("inflow", lit(0.0))
    shard_ids = explode(sequence(lit(0), col("dst_shards") - 1)).alias("shard")
    # Express scores as multiples of the base so that every iteration can reuse the generated code for the link scan.
    next_inflow = F.sum(damping * (1 + inflow) / col("out_links")).alias("inflow")

    sharded_links = _shard_links(links, links_per_shard).persist()
    try:
        scale = base = 1 / node_count
        inflows = sharded_links.select(
            "dst", "dst_shards", lit(0.0).alias("inflow")
        ).limit(0)
        for _ in range(iterations):
            src_inflows = inflows.select(
                col("dst").alias("src"),
                shard_ids,
                (inflow * (scale / base)).alias("inflow"),
            )
            contributions = sharded_links.join(src_inflows, ["src", "shard"], "left")
            inflows = checkpoint(
                contributions.groupBy("dst", "dst_shards").agg(next_inflow)
            )
            scale, base = (
                base,
                (1 - base * inflows.agg(sum_or_zero("inflow")).first()[0]) / node_count,
            )
    finally:
        sharded_links.unpersist()

    followers = links.groupBy("dst").agg(count("*").alias("followers"))
    ranked = (
        nodes.toDF("dst").join(inflows, "dst", "left").join(followers, "dst", "left")
    )
    return ranked.select(
        col("dst").alias("user_id"), (base + scale * inflow).alias("score"), "followers"
    ).fillna(0)


def _shard_links(links: DataFrame, links_per_shard: int) -> DataFrame:
    """Partition the links by source, splitting sources with a high out-degree into several shards to limit skew."""
    num_shards = ceil(count("*") / links_per_shard).cast("int")
    out_degrees = links.groupBy("src").agg(
        count("*").alias("out_links"), num_shards.alias("shards")
    )
    split_nodes = (
        out_degrees.filter(col("shards") > 1)
        .select("src", "shards")
        .toDF("dst", "dst_shards")
    )
    annotated = skew_join(
        skew_join(links, out_degrees, "src"), split_nodes, "dst", "left"
    ).fillna(1, ["dst_shards"])
    sharded_links = annotated.withColumn(
        "shard", pmod(F.hash("dst"), col("shards"))
    ).drop("shards")
    num_partitions = min(
        links.count() // links_per_shard + 1, get_shuffle_partitions(links.sparkSession)
    )
    return (
        checkpoint(sharded_links)
        .repartition(num_partitions, "src", "shard")
        .sortWithinPartitions("src", "shard")
    )
