"""Storage for the user graph: a node table and an edge table that preserves parallel edges and self-loops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, asc_nulls_last, col, count_if, lit, posexplode

from kinlake.graph.edges import RELATIONSHIP_TYPES, get_node_ids
from kinlake.operators.joins import broadcast_if_small
from kinlake.runtime import checkpoint
from kinlake.schemas import GRAPH_NODES, RELATIONSHIPS
from kinlake.sources.versioned import VersionedTable


class GraphStore:
    """Versioned node and edge tables under one folder. Nodes are written first to prevent dangling edges."""

    def __init__(self, spark: SparkSession, folder: str):
        self.nodes = VersionedTable(
            spark, f"{folder}/nodes", {**GRAPH_NODES.columns, "version": "bigint"}
        )
        self.edges = VersionedTable(spark, f"{folder}/edges", RELATIONSHIPS.columns)

    def load(self, relationships: DataFrame) -> None:
        """Store an existing graph as version 0, without filtering by edge type."""
        self._append(relationships, version=0)

    def add_relationships(self, batch: DataFrame, version: int) -> None:
        """Append every friend, follow and block row as an edge, and create any missing nodes.

        Duplicate rows are separate edges, so a batch is identified by its ``version``, starting at 1. Writing
        the same version again overwrites it.
        """
        self._append(
            batch.filter(col("relationship_type").isin(*RELATIONSHIP_TYPES)), version
        )

    def degrees(self) -> DataFrame:
        """Return each node's out-degree, in-degree and the ``version`` that created it."""
        endpoints = self.edges.read().select(
            posexplode(array("from_user_id", "to_user_id")).alias("end", "id")
        )
        counts = endpoints.groupBy("id").agg(
            count_if(col("end") == 0).alias("out_edges"),
            count_if(col("end") == 1).alias("in_edges"),
        )
        return self.nodes.read().join(counts, "id")

    def _append(self, edges: DataFrame, version: int) -> None:
        new_nodes = get_node_ids(edges).join(
            self.nodes.read_unmerged(before=version), "id", "left_anti"
        )
        self.nodes.append(new_nodes.withColumn("version", lit(version)), version)
        self.edges.append(edges, version)


def match_edges(
    relationships: DataFrame, users: DataFrame, edge_type: str, limit: int = 25
) -> DataFrame:
    """Return the first ``limit`` matches of (user)-[edge_type]->(user), with emails for endpoints that have an account.

    The matches are selected first and the users table is filtered to their endpoints, which avoids shuffling it.
    """
    order = ["from_user_id", "to_user_id", asc_nulls_last("created_at")]
    matched = checkpoint(
        relationships.filter(col("relationship_type") == edge_type)
        .orderBy(*order)
        .limit(limit)
    )
    emails = users.select("id", "email").join(
        broadcast_if_small(get_node_ids(matched), 2 * limit), "id", "left_semi"
    )
    return (
        matched.join(emails.toDF("from_user_id", "from_email"), "from_user_id", "left")
        .join(emails.toDF("to_user_id", "to_email"), "to_user_id", "left")
        .select(
            "from_user_id",
            "from_email",
            "relationship_type",
            "created_at",
            "to_user_id",
            "to_email",
        )
        .orderBy(*order)
    )
