"""Group recommendations based on clustering groups by co-membership."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when, xxhash64

from kinlake.graph.communities import community_levels
from kinlake.graph.components import compose_labels
from kinlake.operators.joins import force_shuffle_join, skew_join
from kinlake.operators.ranking import explode_positions, with_row_number, top_per_group
from kinlake.operators.rows import drop_incomplete_rows, union_all
from kinlake.runtime import materialize

MEMBERSHIP_KEYS = ("user_id", "group_id")
CLUSTER_KEYS = ("level", "label")


def deduplicate_memberships(memberships: DataFrame) -> DataFrame:
    """Return the distinct non-null (``user_id``, ``group_id``) pairs from the raw membership table."""
    id_columns = ("users_id", "groups_id")
    return (
        drop_incomplete_rows(memberships, *id_columns)
        .select(*id_columns)
        .toDF(*MEMBERSHIP_KEYS)
        .distinct()
    )


def mark_held_out(memberships: DataFrame, min_groups: int = 3) -> DataFrame:
    """Add ``is_held_out``, true for the highest group id of each user in at least ``min_groups`` groups."""
    held_out_group = when(F.count("*") >= min_groups, F.max("group_id")).alias("spare")
    joined_df = skew_join(
        memberships,
        force_shuffle_join(memberships.groupBy("user_id").agg(held_out_group)),
        "user_id",
    )
    return joined_df.select(
        *MEMBERSHIP_KEYS, col("group_id").eqNullSafe(col("spare")).alias("is_held_out")
    )


def recommend_groups(memberships: DataFrame, count: int = 10) -> DataFrame:
    """Recommend the top ``count`` groups each member has not joined, with ``rank`` and ``score``.

    The model is trained on all memberships without generating pairs of a user's groups. A user gets fewer than
    ``count`` recommendations only if no other groups are available.
    """
    memberships = materialize(memberships)
    return rank_top_groups(memberships, materialize(cluster_groups(memberships)), count)


def cluster_groups(memberships: DataFrame) -> DataFrame:
    """Return each group's cluster ``label`` at every ``level``, from the finest communities to one root cluster.

    Communities are detected on the bipartite graph with users and groups as nodes and memberships as edges.
    """
    user_node, group_node = (xxhash64(lit(name), name) for name in MEMBERSHIP_KEYS)
    edges = memberships.select(user_node.alias("src"), group_node.alias("dst"))
    levels = [force_shuffle_join(level) for level in community_levels(edges)]
    groups = memberships.select(
        col("group_id").alias("id"), group_node.alias("label")
    ).distinct()
    community_labels = [
        compose_labels([groups, *levels[:depth]]) for depth in range(1, len(levels) + 1)
    ]
    labels_by_level = [*community_labels, groups.withColumn("label", lit(0))]
    clusters = union_all(
        labels.withColumn("level", lit(level))
        for level, labels in enumerate(labels_by_level)
    )
    return clusters.withColumnRenamed("id", "group_id")


def rank_top_groups(
    memberships: DataFrame, clusters: DataFrame, count: int
) -> DataFrame:
    """Return each user's exact top ``count`` groups, ordered by score, then size, then id.

    A group's score in a cluster is the user's share of memberships in the cluster times the group's share of the
    cluster's memberships; its final score is the maximum over clusters. Within a cluster this ranks groups by size,
    so only the top ``count`` are needed as candidates, plus one for each group the user has joined there.
    """
    sized_groups = clusters.join(
        memberships.groupBy("group_id").agg(F.count("*").alias("size")), "group_id"
    )
    cluster_volumes = sized_groups.groupBy(*CLUSTER_KEYS).agg(
        F.sum("size").alias("volume")
    )
    ranked_groups = skew_join(
        with_row_number(sized_groups, CLUSTER_KEYS, [desc("size"), "group_id"]),
        cluster_volumes,
        CLUSTER_KEYS,
    )

    user_clusters = (
        skew_join(memberships, clusters, "group_id")
        .groupBy("user_id", *CLUSTER_KEYS)
        .agg(F.count("*").alias("inside"))
    )
    user_clusters = skew_join(
        user_clusters,
        force_shuffle_join(
            memberships.groupBy("user_id").agg(F.count("*").alias("joined"))
        ),
        "user_id",
    )
    score = col("inside") / col("joined") * (col("size") / col("volume"))
    candidates = (
        skew_join(
            explode_positions(user_clusters, col("inside") + count),
            ranked_groups,
            [*CLUSTER_KEYS, "place"],
        )
        .groupBy(*MEMBERSHIP_KEYS)
        .agg(F.max(score).alias("score"), F.max("size").alias("size"))
        .join(force_shuffle_join(memberships), list(MEMBERSHIP_KEYS), "left_anti")
    )
    top_groups = top_per_group(
        candidates, ["user_id"], [desc("score"), desc("size"), "group_id"], count
    )
    return top_groups.select("user_id", "rank", "group_id", "score")
