"""Extraction from the source stores to bronze. Data is stored raw, so bronze can always be reprocessed."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, explode, lit, map_keys, try_element_at

from kinlake.runtime import run_concurrently
from kinlake.schemas import (
    DATED_TABLES,
    EVENT_TABLES,
    GRAPH_NODES,
    LAKE_TABLES,
    NODE_PROPERTIES,
    Table,
)
from kinlake.sources.lake import Lake, Layer
from kinlake.sources.stores import Sources


def extract_tables(
    sources: Sources, lake: Lake, tables: Sequence[Table], day: date | None
) -> dict[str, int]:
    """Extract tables to bronze concurrently for a run date, and return row counts by table name.

    Dated relational tables are extracted incrementally for that day; memberships and events are copied in full.
    Without a run date, every table is copied in full to its undated directory.
    """

    def extract_table(table: Table) -> tuple[str, int]:
        return table.name, _write_and_count(
            lake, table, _read_source(sources, table, day), day
        )

    return dict(
        run_concurrently(
            lake.spark, [partial(extract_table, table) for table in tables]
        )
    )


def extract_days(
    sources: Sources, lake: Lake, table: Table, days: Sequence[date]
) -> None:
    """Extract multiple run dates of a dated relational table in a single pass over the source."""
    lake.write_days(
        Layer.BRONZE,
        table,
        sources.relational.read_days(table, min(days), max(days)),
        days,
    )


def export_graph_nodes(sources: Sources, lake: Lake, nodes: Table = GRAPH_NODES) -> int:
    """Overwrite the undated bronze table of graph nodes, one column per property, and return its row count.

    The app's nodes have only an ID. For additional typed properties, pass ``GRAPH_NODES.with_types(properties)``.
    """
    return _write_and_count(lake, nodes, sources.graph.read(nodes), None)


def export_node_properties(nodes: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the undated bronze table for nodes of any label, and read it back untyped using its CSV header.

    Each key in the ``properties`` map of ``nodes`` becomes a column, and only the distinct keys are collected
    to the driver. If there are no keys, the table has a single empty ``id`` column.
    """
    key_rows = nodes.select(explode(map_keys("properties"))).distinct().collect()
    property_names = sorted(name for (name,) in key_rows) or ["id"]
    flattened_df = nodes.select(
        *(
            try_element_at("properties", lit(name)).alias(name)
            for name in property_names
        )
    )
    lake.write(
        Layer.BRONZE,
        NODE_PROPERTIES.with_types(dict.fromkeys(property_names, "string")),
        flattened_df,
    )
    return lake.read_untyped(NODE_PROPERTIES)


def extract_stores(
    sources: Sources,
    lake: Lake,
    day: date | None,
    tables: Sequence[Table] = LAKE_TABLES,
) -> dict[str, int]:
    """Extract the relational, event and graph stores concurrently, and return row counts by table name."""
    jobs = [
        partial(extract_tables, sources, lake, tables, day),
        partial(export_graph_nodes, sources, lake),
    ]
    row_counts, node_count = run_concurrently(lake.spark, jobs)
    return {**row_counts, GRAPH_NODES.name: node_count}


def _write_and_count(lake: Lake, table: Table, df: DataFrame, day: date | None) -> int:
    """Write to bronze and return the row count. Observing the write avoids reparsing the files and is retry-safe."""
    observation = Observation()
    lake.write(
        Layer.BRONZE, table, df.observe(observation, count("*").alias("rows")), day
    )
    return observation.get["rows"]


def _read_source(sources: Sources, table: Table, day: date | None) -> DataFrame:
    if table in EVENT_TABLES:
        return sources.events.read(table)
    if table in DATED_TABLES and day is not None:
        return sources.relational.read_days(table, day, day)
    return sources.relational.read(table)
