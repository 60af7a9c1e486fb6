"""Bronze-to-silver, silver-to-gold and warehouse load stages. Each reads the previous stage's stored output."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kinlake import schemas
from kinlake.functions.times import end_of_day, next_midnight, start_of_day
from kinlake.gold.activity import user_activity_per_day
from kinlake.gold.impact import notif_impact_per_day
from kinlake.operators.rows import count_table_rows
from kinlake.runtime import run_concurrently
from kinlake.schemas import Table
from kinlake.silver.cleaning import clean
from kinlake.sources.lake import RUN_DATE_COLUMN, Lake, Layer
from kinlake.sources.stores import Store
from kinlake.sources.warehouse import Warehouse

ACTIVITY_INPUTS = (schemas.SESSION_EVENTS, schemas.MESSAGES, schemas.PURCHASES)
IMPACT_INPUTS = (schemas.NOTIFICATIONS, schemas.READ_MARKS, schemas.SESSION_EVENTS)
GOLD_INPUTS = (*schemas.EVENT_TABLES, schemas.READ_MARKS)


def bronze_to_silver(
    lake: Lake, tables: Sequence[Table], day: date, cutoff: datetime
) -> None:
    """Clean each bronze table for a run date and write it to silver."""

    def clean_table(table: Table) -> None:
        lake.write(
            Layer.SILVER,
            table,
            clean(table, lake.read(Layer.BRONZE, table, day), cutoff),
            day,
        )

    run_concurrently(lake.spark, [partial(clean_table, table) for table in tables])


def clean_days(lake: Lake, table: Table, days: Sequence[date]) -> None:
    """Clean multiple run dates of a bronze table in a single pass, each independently and with its own cutoff."""
    bronze_df = lake.read_days(Layer.BRONZE, table, days)
    silver_df = clean(
        table, bronze_df, next_midnight(RUN_DATE_COLUMN), within=[RUN_DATE_COLUMN]
    )
    lake.write_days(Layer.SILVER, table, silver_df, days)


def load_source_to_silver(
    store: Store, lake: Lake, tables: Sequence[Table], day: date, cutoff: datetime
) -> None:
    """Clean full source tables directly into one silver run date. Intended for typed exports that can skip bronze."""

    def clean_table(table: Table) -> None:
        lake.write(Layer.SILVER, table, clean(table, store.read(table), cutoff), day)

    run_concurrently(lake.spark, [partial(clean_table, table) for table in tables])


def rebuild_gold_as_of(store: Store, lake: Lake, day: date) -> None:
    """Rebuild a past run date's gold tables directly from source rows timestamped before the end of that day."""

    def read_as_of(table: Table) -> DataFrame:
        return clean(
            table,
            store.read(table).filter(col(table.time_column) < end_of_day(day)),
            end_of_day(day),
        )

    gold_dfs = {
        schemas.USER_ACTIVITY: user_activity_per_day(*map(read_as_of, ACTIVITY_INPUTS)),
        schemas.NOTIFICATION_IMPACT: notif_impact_per_day(
            *map(read_as_of, IMPACT_INPUTS)
        ),
    }
    run_concurrently(
        lake.spark,
        [
            partial(lake.write, Layer.GOLD, table, df, day)
            for table, df in gold_dfs.items()
        ],
    )


def build_user_activity(lake: Lake, day: date) -> None:
    """Build the gold daily user activity table from the run date's silver tables."""
    input_dfs = [lake.read(Layer.SILVER, table, day) for table in ACTIVITY_INPUTS]
    lake.write(
        Layer.GOLD, schemas.USER_ACTIVITY, user_activity_per_day(*input_dfs), day
    )


def build_notification_impact(
    lake: Lake, day: date, marks_before: datetime | None = None
) -> None:
    """Build the gold notification impact table from the run date's silver tables.

    Events are full snapshots, but read marks are incremental, so marks from all earlier run dates are also
    loaded. If ``marks_before`` is set, exactly the marks updated before that timestamp are included.
    """
    stored_days = lake.stored_days(Layer.SILVER, schemas.READ_MARKS)
    days = {
        day,
        *(
            run_date
            for run_date in stored_days
            if start_of_day(run_date) < (marks_before or end_of_day(day))
        ),
    }
    marks = lake.read_days(Layer.SILVER, schemas.READ_MARKS, sorted(days))
    if marks_before is not None:
        marks = marks.filter(col("updated_at") < marks_before)
    notifications = lake.read(Layer.SILVER, schemas.NOTIFICATIONS, day)
    events = lake.read(Layer.SILVER, schemas.SESSION_EVENTS, day)
    lake.write(
        Layer.GOLD,
        schemas.NOTIFICATION_IMPACT,
        notif_impact_per_day(notifications, marks, events),
        day,
    )


def build_gold(lake: Lake, day: date, marks_before: datetime | None = None) -> None:
    """Build both gold tables for a run date concurrently."""
    jobs = [
        partial(build_user_activity, lake, day),
        partial(build_notification_impact, lake, day, marks_before),
    ]
    run_concurrently(lake.spark, jobs)


def load_warehouse(lake: Lake, warehouse: Warehouse, day: date) -> None:
    """Overwrite both warehouse tables with the run date's gold tables, then back them up under that date.

    Both gold tables are opened first, so a missing run date fails before the warehouse is modified.
    """
    gold_dfs = {
        target: lake.read(Layer.GOLD, table, day)
        for table, target in schemas.GOLD_TO_WAREHOUSE.items()
    }
    run_concurrently(
        lake.spark,
        [partial(warehouse.replace, table, df) for table, df in gold_dfs.items()],
    )
    backup_jobs = [
        partial(lake.write, Layer.BACKUP, table, warehouse.read(table), day)
        for table in gold_dfs
    ]
    run_concurrently(lake.spark, backup_jobs)


def restore_warehouse(lake: Lake, warehouse: Warehouse, day: date) -> DataFrame:
    """Restore both warehouse tables from a run date's backup, and return their row counts."""
    backup_dfs = {
        table: lake.read(Layer.BACKUP, table, day)
        for table in schemas.GOLD_TO_WAREHOUSE.values()
    }
    run_concurrently(
        lake.spark,
        [partial(warehouse.replace, table, df) for table, df in backup_dfs.items()],
    )
    return count_table_rows({table.name: warehouse.read(table) for table in backup_dfs})
