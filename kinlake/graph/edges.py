"""Simple graphs built from the relationships table. An edge list has the columns ``src`` and ``dst``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    struct,
)

from kinlake.operators.joins import skew_join

# Relationship types supported by the app.
FRIEND = "FRIEND"
FOLLOW = "FOLLOW"
BLOCKED = "BLOCKED"
RELATIONSHIP_TYPES = (FRIEND, FOLLOW, BLOCKED)


def get_node_ids(relationships: DataFrame) -> DataFrame:
    """Return each distinct ``id`` that is an endpoint of any relationship."""
    return relationships.select(
        explode(array("from_user_id", "to_user_id")).alias("id")
    ).distinct()


def get_directed_edges(relationships: DataFrame, edge_type: str) -> DataFrame:
    """Return the distinct edges of one type in their stored direction, excluding self-loops."""
    return _get_edges_by_type(relationships, edge_type).distinct()


def get_undirected_edges(relationships: DataFrame, edge_type: str) -> DataFrame:
    """Return the distinct undirected edges of one type, with ``src < dst`` and no self-loops."""
    return canonicalize_edges(_get_edges_by_type(relationships, edge_type)).distinct()


def get_mutual_edges(relationships: DataFrame, edge_type: str) -> DataFrame:
    """Return the user pairs linked in both directions by edges of one type, with ``src < dst`` and no self-loops."""
    edges = canonicalize_edges(
        _get_edges_by_type(relationships, edge_type).withColumn(
            "upward", col("src") < col("dst")
        )
    )
    pairs = edges.groupBy("src", "dst").agg(
        (F.min("upward") != F.max("upward")).alias("is_mutual")
    )
    return pairs.filter("is_mutual").select("src", "dst")


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge so that ``src`` is the smaller endpoint."""
    return edges.withColumns(
        {"src": least("src", "dst"), "dst": greatest("src", "dst")}
    )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single pass, copying the other columns to both rows."""
    directions = array(
        struct("src", "dst"), struct(col("dst").alias("src"), col("src").alias("dst"))
    )
    return edges.select(
        inline(directions),
        *(name for name in edges.columns if name not in ("src", "dst")),
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` of every ``id`` in an undirected edge list."""
    endpoints = edges.select(explode(array("src", "dst")).alias("id"))
    return endpoints.groupBy("id").agg(count("*").alias("degree"))


def with_degrees(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``src_degree`` and ``dst_degree`` from a table of ``id`` and ``degree``."""
    for endpoint in ("src", "dst"):
        edges = skew_join(edges, nodes.toDF(endpoint, f"{endpoint}_degree"), endpoint)
    return edges


def without_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Drop the edges where either endpoint matches an ``id`` in ``nodes``."""
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges, nodes.select(col("id").alias(endpoint)), endpoint, "left_anti"
        )
    return edges


def _get_edges_by_type(relationships: DataFrame, edge_type: str) -> DataFrame:
    edges = relationships.filter(col("relationship_type") == edge_type)
    renamed = edges.select(
        col("from_user_id").alias("src"), col("to_user_id").alias("dst")
    )
    return renamed.filter(col("src") != col("dst"))
