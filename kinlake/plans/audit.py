"""Control totals, computed from stored data so that they reflect what downstream consumers read."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    date_add,
    explode,
    length,
    lit,
)

from kinlake import schemas
from kinlake.functions.numbers import sum_or_zero
from kinlake.functions.times import date_range, interval_micros
from kinlake.operators.rows import (
    conform_to_schema,
    union_with_label,
    count_table_rows,
    union_all,
)
from kinlake.schemas import Table
from kinlake.sources.lake import RUN_DATE_COLUMN, Lake, Layer
from kinlake.sources.warehouse import Warehouse


def summarize_bronze(lake: Lake, tables: Sequence[Table], day: date) -> DataFrame:
    """Return row and null counts per bronze table for a run date."""
    return union_with_label(
        {
            table.name: lake.read(Layer.BRONZE, table, day).agg(
                *_row_and_null_counts(table, day)
            )
            for table in tables
        }
    )


def summarize_event_snapshots(lake: Lake, day: date) -> DataFrame:
    """Return row, null and character counts and the first and last event time per bronze event table."""

    def summarize_table(table: Table) -> DataFrame:
        char_count = sum(
            coalesce(length(name), lit(0)) for name in table.columns_of("string")
        )
        return lake.read(Layer.BRONZE, table, day).agg(
            *_row_and_null_counts(table, day),
            sum_or_zero(char_count).alias("text_chars"),
            F.min(table.time_column).alias("first_time"),
            F.max(table.time_column).alias("last_time"),
        )

    return union_with_label(
        {table.name: summarize_table(table) for table in schemas.EVENT_TABLES}
    )


def count_dropped_rows(
    lake: Lake, tables: Sequence[Table], day: date, count_users: bool = False
) -> DataFrame:
    """Return bronze, silver and dropped row counts per table, and optionally the distinct user count in silver."""
    silver_metrics = {"silver_rows": count("*")}
    if count_users:
        silver_metrics["silver_users"] = count_distinct("user_id")

    def summarize_table(table: Table) -> DataFrame:
        bronze_count_df = lake.read(Layer.BRONZE, table, day).agg(
            count("*").alias("bronze_rows")
        )
        silver_aggs = [expr.alias(name) for name, expr in silver_metrics.items()]
        return union_all(
            [bronze_count_df, lake.read(Layer.SILVER, table, day).agg(*silver_aggs)]
        )

    counts_df = union_with_label(
        {table.name: summarize_table(table) for table in tables}
    )
    bronze_rows, silver_rows, *user_counts = (
        F.sum(name).alias(name) for name in ("bronze_rows", *silver_metrics)
    )
    dropped_rows = (F.sum("bronze_rows") - F.sum("silver_rows")).alias("dropped_rows")
    return counts_df.groupBy("table_name").agg(
        bronze_rows, silver_rows, dropped_rows, *user_counts
    )


def count_extracted_rows(lake: Lake, day: date) -> DataFrame:
    """Return the ``row_count`` of each bronze table for a run date and of the graph export."""
    bronze_dfs = {
        table.name: lake.read(Layer.BRONZE, table, day) for table in schemas.LAKE_TABLES
    }
    return count_table_rows(
        {
            **bronze_dfs,
            schemas.GRAPH_NODES.name: lake.read(Layer.BRONZE, schemas.GRAPH_NODES),
        }
    )


def count_run_rows(
    lake: Lake, warehouse: Warehouse, day: date, bronze_counts: Mapping[str, int]
) -> DataFrame:
    """Return the ``row_count`` for each ``layer`` and ``table_name`` written by a daily run.

    Parquet stores row counts in its metadata. Bronze uses the counts captured at write time to avoid reparsing CSV.
    """
    count_map = create_map(
        *(lit(item) for entry in bronze_counts.items() for item in entry)
    )
    warehouse_tables = tuple(schemas.GOLD_TO_WAREHOUSE.values())

    def count_layer_rows(layer: Layer, tables: Sequence[Table]) -> DataFrame:
        return count_table_rows(
            {table.name: lake.read(layer, table, day) for table in tables}
        )

    counts_by_layer = {
        "bronze": lake.spark.range(1, numPartitions=1).select(
            explode(count_map).alias("table_name", "row_count")
        ),
        "silver": count_layer_rows(Layer.SILVER, schemas.LAKE_TABLES),
        "gold": count_layer_rows(Layer.GOLD, tuple(schemas.GOLD_TO_WAREHOUSE)),
        "warehouse": count_table_rows(
            {table.name: warehouse.read(table) for table in warehouse_tables}
        ),
        "backup": count_layer_rows(Layer.BACKUP, warehouse_tables),
    }
    return union_with_label(counts_by_layer, "layer")


def summarize_warehouse(lake: Lake, warehouse: Warehouse, day: date) -> DataFrame:
    """Return row, user and backup row counts and total duration per warehouse table and event date."""

    def summarize_table(table: Table) -> DataFrame:
        event_date = col(table.time_column).alias("event_date")
        (duration_col,) = table.columns_of(schemas.INTERVAL)
        grouped = warehouse.read(table).groupBy(event_date)
        totals_df = grouped.agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("users"),
            interval_micros(F.sum(duration_col)).alias("total_time"),
        )
        backup_counts = (
            lake.read(Layer.BACKUP, table, day)
            .groupBy(event_date)
            .agg(count("*").alias("backup_rows"))
        )
        return totals_df.join(backup_counts, "event_date", "left").fillna(
            0, ["backup_rows"]
        )

    return union_with_label(
        {
            table.name: summarize_table(table)
            for table in schemas.GOLD_TO_WAREHOUSE.values()
        }
    )


def reconcile_restore(
    lake: Lake, warehouse: Warehouse, day: date, previous_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Compare each restored warehouse table with ``previous_dfs`` and with the gold table for ``day``, by event date.

    Rows are compared on all columns, so a modified row counts twice. ``mismatched_rows`` should be zero.
    """

    def reconcile_table(gold: Table, table: Table) -> DataFrame:
        states = {
            "before": previous_dfs[table],
            "after": warehouse.read(table),
            "gold": lake.read(Layer.GOLD, gold, day),
        }
        union_df = union_with_label(
            {name: conform_to_schema(df, gold) for name, df in states.items()}, "state"
        )
        counts_df = union_df.groupBy(*gold.columns).agg(
            *(count_if(union_df.state == name).alias(name) for name in states)
        )
        (duration_col,) = table.columns_of(schemas.INTERVAL)
        return counts_df.groupBy(col(table.time_column).alias("event_date")).agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            F.sum(F.abs(col("after") - col("before"))).alias("changed_rows"),
            F.sum(F.abs(col("after") - col("gold"))).alias("mismatched_rows"),
            sum_or_zero(col("after") * col(duration_col)).alias("total_time"),
        )

    return union_with_label(
        {
            table.name: reconcile_table(gold, table)
            for gold, table in schemas.GOLD_TO_WAREHOUSE.items()
        }
    )


def count_rows_per_day(
    lake: Lake, warehouse: Warehouse, first: date, last: date
) -> DataFrame:
    """Return the daily ``row_count`` of the dated silver tables and the warehouse tables, including empty days."""
    days = date_range(first, last)
    dates_by_table = {
        table.name: lake.read_days(Layer.SILVER, table, days).select(RUN_DATE_COLUMN)
        for table in schemas.DATED_TABLES
    }
    for table in schemas.GOLD_TO_WAREHOUSE.values():
        event_date = col(table.time_column)
        in_range_df = warehouse.read(table).filter(event_date.between(first, last))
        dates_by_table[table.name] = in_range_df.select(
            event_date.alias(RUN_DATE_COLUMN)
        )

    date_spine = lake.spark.range(len(days), numPartitions=1).select(
        date_add(lit(first), col("id").cast("int")).alias(RUN_DATE_COLUMN),
        explode(lit(list(dates_by_table))).alias("table_name"),
    )
    union_df = union_all(
        [
            date_spine,
            union_with_label(dates_by_table).withColumn("is_stored", lit(True)),
        ]
    )
    return union_df.groupBy(RUN_DATE_COLUMN, "table_name").agg(
        count("is_stored").alias("row_count")
    )


def _row_and_null_counts(table: Table, day: date) -> list[Column]:
    null_count = sum(count_if(col(name).isNull()) for name in table.columns)
    return [
        lit(day).alias(RUN_DATE_COLUMN),
        count("*").alias("row_count"),
        null_count.alias("null_cells"),
    ]
