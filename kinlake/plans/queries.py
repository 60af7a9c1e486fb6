"""Convenience wrappers that run the batch jobs on a directory of source tables.

Each runs its job against a new scratch lake in the cluster's shared directory and reports on the output. To
persist a lake between runs, call the jobs directly or use the CLI.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinlake import defaults, schemas
from kinlake.functions.times import end_of_day
from kinlake.plans import audit, extract, refine
from kinlake.plans.backfill import backfill
from kinlake.plans.daily import run_daily
from kinlake.plans.snapshot import run_users_snapshot
from kinlake.runtime import materialize
from kinlake.sources.lake import Lake, Layer
from kinlake.sources.stores import ParquetStore, Sources
from kinlake.sources.warehouse import Warehouse


def daily_run(
    spark: SparkSession, data_dir: str, day: date = defaults.RUN_DATE
) -> DataFrame:
    """Run the daily pipeline end to end and return row counts for every layer."""
    return run_daily(
        Sources.from_folder(spark, data_dir),
        Lake.scratch(spark),
        Warehouse.scratch(spark),
        day,
    )


def extract_relational_to_bronze(
    spark: SparkSession, data_dir: str, day: date = defaults.RUN_DATE
) -> DataFrame:
    """Extract a day's new relational rows and all memberships, and return row and null counts."""
    lake = Lake.scratch(spark)
    extract.extract_tables(
        Sources.from_folder(spark, data_dir), lake, schemas.RELATIONAL_TABLES, day
    )
    return audit.summarize_bronze(lake, schemas.RELATIONAL_TABLES, day)


def extract_events_to_bronze(
    spark: SparkSession, data_dir: str, day: date = defaults.RUN_DATE
) -> DataFrame:
    """Write full snapshots of the four event tables and return their control totals."""
    lake = Lake.scratch(spark)
    extract.extract_tables(
        Sources.from_folder(spark, data_dir), lake, schemas.EVENT_TABLES, day
    )
    return audit.summarize_event_snapshots(lake, day)


def export_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the nodes of the user graph to bronze and read them back."""
    lake = Lake.scratch(spark)
    extract.export_graph_nodes(Sources.from_folder(spark, data_dir), lake)
    return lake.read(Layer.BRONZE, schemas.GRAPH_NODES)


def bronze_messages_round_trip(
    spark: SparkSession, data_dir: str, day: date = defaults.RUN_DATE
) -> DataFrame:
    """Round-trip raw chat messages through bronze CSV, preserving types and values. Empty strings become null."""
    lake = Lake.scratch(spark)
    extract.extract_tables(
        Sources.from_folder(spark, data_dir), lake, [schemas.MESSAGES], day
    )
    return lake.read(Layer.BRONZE, schemas.MESSAGES, day)


def relational_bronze_to_silver(
    spark: SparkSession, data_dir: str, day: date = defaults.RUN_DATE
) -> DataFrame:
    """Clean a day's five relational bronze tables into silver, and return retained and dropped row counts."""
    lake = Lake.scratch(spark)
    extract.extract_tables(
        Sources.from_folder(spark, data_dir), lake, schemas.RELATIONAL_TABLES, day
    )
    refine.bronze_to_silver(lake, schemas.RELATIONAL_TABLES, day, end_of_day(day))
    return audit.count_dropped_rows(lake, schemas.RELATIONAL_TABLES, day)


def events_bronze_to_silver(
    spark: SparkSession, data_dir: str, day: date = defaults.RUN_DATE
) -> DataFrame:
    """Clean a day's four event snapshots into silver, and count retained rows, dropped rows and distinct users."""
    lake = Lake.scratch(spark)
    extract.extract_tables(
        Sources.from_folder(spark, data_dir), lake, schemas.EVENT_TABLES, day
    )
    refine.bronze_to_silver(lake, schemas.EVENT_TABLES, day, end_of_day(day))
    return audit.count_dropped_rows(lake, schemas.EVENT_TABLES, day, count_users=True)


def warehouse_load(
    spark: SparkSession, data_dir: str, day: date = defaults.RUN_DATE
) -> DataFrame:
    """Load a run's gold tables into the warehouse, back it up, and return totals per table and event date."""
    lake = Lake.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    refine.load_source_to_silver(
        ParquetStore(spark, data_dir), lake, refine.GOLD_INPUTS, day, end_of_day(day)
    )
    refine.build_gold(lake, day)
    refine.load_warehouse(lake, warehouse, day)
    return audit.summarize_warehouse(lake, warehouse, day)


def warehouse_restore(
    spark: SparkSession,
    data_dir: str,
    day: date = defaults.RESTORE_DATE,
    latest_day: date = defaults.RUN_DATE,
) -> DataFrame:
    """Load and back up two run dates, restore the earlier one, and reconcile it against that day's gold tables."""
    lake = Lake.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    for run_date in (day, latest_day):
        refine.rebuild_gold_as_of(ParquetStore(spark, data_dir), lake, run_date)
        refine.load_warehouse(lake, warehouse, run_date)
    previous_dfs = {
        table: materialize(warehouse.read(table))
        for table in schemas.GOLD_TO_WAREHOUSE.values()
    }
    refine.restore_warehouse(lake, warehouse, day)
    return audit.reconcile_restore(lake, warehouse, day, previous_dfs)


def users_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the undated snapshot and return the warehouse table of users who have an email."""
    sources = Sources.from_folder(spark, data_dir)
    return run_users_snapshot(sources, Lake.scratch(spark), Warehouse.scratch(spark))


def backfill_days(
    spark: SparkSession,
    data_dir: str,
    first: date = defaults.PERIOD_START,
    last: date = defaults.RUN_DATE,
) -> DataFrame:
    """Backfill a range of run dates in one job and return row counts per day and table."""
    sources = Sources.from_folder(spark, data_dir)
    return backfill(sources, Lake.scratch(spark), Warehouse.scratch(spark), first, last)
