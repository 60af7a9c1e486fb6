"""Triangle counts and the local clustering coefficient."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    size,
    struct,
    when,
)

from kinlake.graph.edges import degrees, with_degrees
from kinlake.operators.joins import skew_join
from kinlake.runtime import checkpoint


def count_triangles_per_user(edges: DataFrame) -> DataFrame:
    """Return each node's ``friends``, ``triangles`` and ``clustering`` coefficient, given distinct undirected edges.

    Each edge is oriented toward its higher-degree endpoint. This bounds the out-degree at sqrt(2 * edges) and
    leaves hubs with almost no outgoing edges. Every triangle is then found exactly once by intersecting the
    adjacency lists of an edge's endpoints, without enumerating pairs of neighbors.
    """
    edges = checkpoint(edges)
    node_degrees = checkpoint(degrees(edges))
    endpoints = [
        struct(col(f"{side}_degree").alias("degree"), col(side).alias("id"))
        for side in ("src", "dst")
    ]
    edges_by_source = with_degrees(edges, node_degrees).groupBy(
        least(*endpoints)["id"].alias("id")
    )
    adjacency = checkpoint(
        edges_by_source.agg(collect_list(greatest(*endpoints)["id"]).alias("above"))
    )

    candidate_edges = adjacency.filter(size("above") > 1).withColumn(
        "middle", explode("above")
    )
    triangles = skew_join(
        candidate_edges, adjacency.toDF("middle", "above_middle"), "middle"
    ).select(
        "id", "middle", explode(array_intersect("above", "above_middle")).alias("top")
    )
    triangle_nodes = triangles.select(explode(array("id", "middle", "top")).alias("id"))
    triangle_counts = triangle_nodes.groupBy("id").agg(count("*").alias("triangles"))

    degree = col("degree")
    clustering = when(
        degree > 1, 2.0 * col("triangles") / (degree * (degree - 1.0))
    ).otherwise(0.0)
    return (
        node_degrees.join(triangle_counts, "id", "left")
        .fillna(0, ["triangles"])
        .select(
            col("id").alias("user_id"),
            degree.alias("friends"),
            "triangles",
            clustering.alias("clustering"),
        )
    )
