"""Exact friend suggestions ranked by mutual friend count, without enumerating all pairs of a hub's friends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    lit,
    size,
    struct,
)

from kinlake.graph.edges import add_reverse_edges, degrees
from kinlake.operators.joins import broadcast_if_small, fan_out_join, skew_join
from kinlake.operators.ranking import explode_positions, with_row_number, top_per_group
from kinlake.operators.rows import union_all
from kinlake.runtime import materialize

PAIR_KEY = ("user_id", "suggested_id")

# Maximum number of hubs in a hub group. Paths through a user's remaining hubs are counted individually.
MAX_HUBS_PER_GROUP = 32


def suggest_friends(
    friendships: DataFrame, blocks: DataFrame, count: int = 10, hub_ties: int = 200
) -> DataFrame:
    """Return each user's top ``count`` suggestions by mutual friend count, breaking ties by smallest id.

    Both inputs are distinct undirected edges; friends and blocked users are never suggested. Two-hop paths are
    counted individually unless they pass through a hub, a user with more than ``hub_ties`` friends and blocks.
    Those paths grow quadratically with the hub's friend count, so :func:`_score_candidates_via_hubs` handles them
    instead. The threshold only affects performance, not the result.
    """
    friendships = materialize(friendships)
    existing_edges = union_all([friendships, blocks])
    user_degrees = materialize(degrees(existing_edges))
    hubs = user_degrees.filter(col("degree") > hub_ties)
    arcs = add_reverse_edges(friendships)

    if hub_count := hubs.count():
        scores = _score_candidates_via_hubs(
            arcs,
            broadcast_if_small(hubs.toDF("via", "size"), hub_count),
            user_degrees,
            count,
        )
    else:
        scores = _count_two_hop_paths(arcs.toDF("user_id", "via"), arcs)

    candidates = skew_join(
        scores, add_reverse_edges(existing_edges).toDF(*PAIR_KEY), PAIR_KEY, "left_anti"
    )
    return _select_top_candidates(
        candidates.filter(col("user_id") != col("suggested_id")), "user_id", count
    )


def _select_top_candidates(scores: DataFrame, origin: str, limit: int) -> DataFrame:
    return top_per_group(
        scores, [origin], [desc("mutual_friends"), "suggested_id"], limit
    )


def _count_two_hop_paths(
    first_hops: DataFrame, arcs: DataFrame, origin: str = "user_id"
) -> DataFrame:
    """Extend each hop from ``origin`` to ``via`` by one friendship, and count the paths per origin and destination."""
    paths = fan_out_join(arcs.toDF("via", "suggested_id"), first_hops, "via")
    return paths.groupBy(origin, "suggested_id").agg(
        F.count("*").alias("mutual_friends")
    )


def _score_candidates_via_hubs(
    arcs: DataFrame, hubs: DataFrame, user_degrees: DataFrame, count: int
) -> DataFrame:
    """Compute exact scores for a candidate set guaranteed to contain every user's top suggestions.

    Users (including hubs) with the same largest hub friends form a hub group, stored in ``circle``. All members
    share the same number of those hubs with any other user, so candidates are ranked once per group. A member only
    needs the top ``count`` of that ranking, plus one for each user who must be excluded. A lower-ranked candidate
    can only overtake these through another mutual friend, and all such paths are counted.
    """
    first_hops = arcs.toDF("user_id", "via")
    rank_limits = user_degrees.select(
        col("id").alias("user_id"), (count + 1 + col("degree")).alias("places")
    )
    members = materialize(
        _assign_hub_groups(skew_join(first_hops, hubs, "via")).join(
            rank_limits, "user_id"
        )
    )
    group_hops = members.select("user_id", explode("circle").alias("via"))
    direct_scores = _count_two_hop_paths(
        first_hops.join(group_hops, ["user_id", "via"], "left_anti"), arcs
    )

    hub_scores = materialize(
        _count_shared_hubs(
            members.groupBy("circle").agg(F.max("places").alias("places")), arcs, hubs
        )
    )
    ranking = with_row_number(
        _add_largest_hub_score(hub_scores, arcs),
        ["circle"],
        [desc("mutual_friends"), "suggested_id"],
    )
    top_ranked = skew_join(
        explode_positions(members, col("places")), ranking, ["circle", "place"]
    )

    candidates = union_all(
        [direct_scores, top_ranked.select(*PAIR_KEY, lit(0).alias("mutual_friends"))]
    )
    candidates = candidates.groupBy(*PAIR_KEY).agg(
        F.sum("mutual_friends").alias("direct")
    )
    candidates = skew_join(
        candidates, members.select("user_id", "circle"), "user_id", "left"
    )
    candidates = skew_join(
        candidates, hub_scores, ["circle", "suggested_id"], "left"
    ).fillna(0, ["mutual_friends"])
    totals = _add_largest_hub_score(candidates, arcs)
    return totals.select(
        *PAIR_KEY, (col("direct") + col("mutual_friends")).alias("mutual_friends")
    )


def _assign_hub_groups(hub_edges: DataFrame) -> DataFrame:
    """Assign each user a hub group (``circle``): the lowest-cost prefix of their hubs, sorted by descending size.

    Including a hub saves the user one path per friend of that hub. Except for the largest hub, those friends are
    enumerated once for the group instead, so the cost is amortised over all users eligible for the group.
    """
    top_hubs = top_per_group(
        hub_edges, ["user_id"], [desc("size"), "via"], MAX_HUBS_PER_GROUP
    )
    cumulative_window = Window.partitionBy("user_id").orderBy("rank")
    prefixes = top_hubs.select(
        "user_id",
        collect_list("via").over(cumulative_window).alias("circle"),
        F.sum("size").over(cumulative_window).alias("saved"),
        F.max("size").over(cumulative_window).alias("free"),
    )
    cost = (col("saved") - col("free")) / col("count") - col("saved")
    prefixes_with_counts = skew_join(
        prefixes, prefixes.groupBy("circle").count(), "circle"
    )
    return prefixes_with_counts.groupBy("user_id").agg(
        F.min(struct(cost, "circle"))["circle"].alias("circle")
    )


def _count_shared_hubs(
    hub_groups: DataFrame, arcs: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Return each hub group's potential top candidates with their shared hub count, excluding the largest hub.

    A candidate who shares two hubs shares at least one that is not the largest. Candidates who share only the
    largest hub are ranked by id, so only the first ``places`` friends of that hub are needed.
    """
    smaller_hubs = hub_groups.select(
        "circle", explode(F.slice("circle", 2, size("circle"))).alias("via")
    )
    hub_friends = skew_join(arcs.toDF("via", "suggested_id"), hubs, "via", "left_semi")
    required_ranks = explode_positions(
        hub_groups.withColumn("via", get("circle", 0)), col("places")
    )
    fallback = skew_join(
        required_ranks,
        with_row_number(hub_friends, ["via"], ["suggested_id"]),
        ["via", "place"],
    )
    score_dfs = [
        _count_two_hop_paths(smaller_hubs, arcs, origin="circle"),
        fallback.select("circle", "suggested_id", lit(0).alias("mutual_friends")),
    ]
    return (
        union_all(score_dfs)
        .groupBy("circle", "suggested_id")
        .agg(F.sum("mutual_friends").alias("mutual_friends"))
    )


def _add_largest_hub_score(scores: DataFrame, arcs: DataFrame) -> DataFrame:
    """Increment ``mutual_friends`` where the suggested user is a friend of the group's largest hub."""
    friends = arcs.toDF("via", "suggested_id").withColumn("bonus", lit(1))
    joined = skew_join(
        scores.withColumn("via", get("circle", 0)),
        friends,
        ["via", "suggested_id"],
        "left",
    )
    total = col("mutual_friends") + coalesce("bonus", lit(0))
    return joined.withColumn("mutual_friends", total).drop("via", "bonus")
