"""Predefined graph queries over a folder of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from kinlake import defaults
from kinlake.functions.times import start_of_day
from kinlake.graph import suggestions
from kinlake.graph.communities import detect_communities
from kinlake.graph.components import find_connected_components
from kinlake.graph.cores import find_k_core_components
from kinlake.graph.distances import find_max_degree_node, compute_shortest_paths
from kinlake.graph.edges import (
    BLOCKED,
    FOLLOW,
    FRIEND,
    get_directed_edges,
    get_mutual_edges,
    get_node_ids,
    get_undirected_edges,
)
from kinlake.graph.pagerank import pagerank
from kinlake.graph.store import GraphStore, match_edges
from kinlake.graph.triangles import count_triangles_per_user
from kinlake.runtime import checkpoint, scratch_folder
from kinlake.schemas import RELATIONSHIPS, USERS
from kinlake.sources.stores import ParquetStore


def add_relationships(
    spark: SparkSession,
    data_dir: str,
    since: date = defaults.PERIOD_START,
    folder: str | None = None,
) -> DataFrame:
    """Store the existing graph, append the edges created on or after ``since``, and return each node's degrees."""
    relationships = _read_relationships(spark, data_dir)
    is_new = col("created_at") >= start_of_day(since)
    graph = GraphStore(spark, folder or scratch_folder(spark, "graph"))
    graph.load(relationships.filter(~is_new | isnull("created_at")))
    graph.add_relationships(relationships.filter(is_new), version=1)
    return graph.degrees().select(
        "id", (col("version") == 1).alias("is_new"), "out_edges", "in_edges"
    )


def match_friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 25 friend edges, with the email of each endpoint."""
    store = ParquetStore(spark, data_dir)
    return match_edges(store.read(RELATIONSHIPS), store.read(USERS), FRIEND)


def follow_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's influence using PageRank on the follow graph."""
    relationships = _read_relationships(spark, data_dir)
    return pagerank(
        get_node_ids(relationships), get_directed_edges(relationships, FOLLOW)
    )


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's connected component in the friendship graph."""
    relationships = _read_relationships(spark, data_dir)
    return find_connected_components(
        get_node_ids(relationships), get_undirected_edges(relationships, FRIEND)
    )


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities in the friendship graph."""
    return detect_communities(
        get_undirected_edges(_read_relationships(spark, data_dir), FRIEND)
    )


def friend_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's hop count and predecessor on the shortest path from the user with the most friends."""
    friendships = checkpoint(
        get_undirected_edges(_read_relationships(spark, data_dir), FRIEND)
    )
    return compute_shortest_paths(find_max_degree_node(friendships), friendships)


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to ten new friends per user, ranked by mutual friend count."""
    relationships = _read_relationships(spark, data_dir)
    friendships = get_undirected_edges(relationships, FRIEND)
    blocks = get_undirected_edges(relationships, BLOCKED)
    return suggestions.suggest_friends(friendships, blocks)


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and clustering coefficient in the friendship graph."""
    return count_triangles_per_user(
        get_undirected_edges(_read_relationships(spark, data_dir), FRIEND)
    )


def mutual_follow_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts that each mutually follow at least four other members, a sign of fake popularity."""
    return find_k_core_components(
        get_mutual_edges(_read_relationships(spark, data_dir), FOLLOW)
    )


def _read_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetStore(spark, data_dir).read(RELATIONSHIPS)
