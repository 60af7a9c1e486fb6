"""Backfill jobs that reprocess a date range in a single pass per table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from kinlake import schemas
from kinlake.functions.times import date_range
from kinlake.gold.activity import user_activity_per_day
from kinlake.gold.impact import notif_impact_per_day
from kinlake.plans import audit
from kinlake.plans.extract import extract_days
from kinlake.plans.refine import clean_days
from kinlake.runtime import run_concurrently
from kinlake.silver import cleaning
from kinlake.sources.lake import Lake
from kinlake.sources.stores import Sources
from kinlake.sources.warehouse import Warehouse


def backfill(
    sources: Sources, lake: Lake, warehouse: Warehouse, first: date, last: date
) -> DataFrame:
    """Rebuild dates ``first`` through ``last`` in the lake and the warehouse, and return the stored row counts.

    Existing data for those dates is removed even if there are no new rows, and other dates are unaffected.
    The job is idempotent: running a range at once, in batches or again after a failure stores the same rows.
    """
    days = date_range(first, last)

    def rebuild_table(table: schemas.Table) -> None:
        extract_days(sources, lake, table, days)
        clean_days(lake, table, days)

    jobs = [partial(rebuild_table, table) for table in schemas.DATED_TABLES]
    jobs.append(partial(reload_user_activity, sources, warehouse, first, last))
    jobs.append(partial(reload_notification_impact, sources, warehouse, first, last))
    run_concurrently(lake.spark, jobs)
    return audit.count_rows_per_day(lake, warehouse, first, last)


def reload_user_activity(
    sources: Sources, warehouse: Warehouse, first: date, last: date
) -> None:
    """Recompute a date range of the warehouse activity table (e.g. for late data), reading only those dates."""
    read_range = partial(sources.events.read_days, first=first, last=last)
    activity_df = user_activity_per_day(
        cleaning.clean_session_events(read_range(schemas.SESSION_EVENTS)),
        cleaning.clean_messages(read_range(schemas.MESSAGES)),
        cleaning.clean_purchases(read_range(schemas.PURCHASES)),
    )
    warehouse.replace_days(
        schemas.WAREHOUSE_ACTIVITY, activity_df, date_range(first, last)
    )


def reload_notification_impact(
    sources: Sources, warehouse: Warehouse, first: date, last: date
) -> None:
    """Recompute a date range of the warehouse notification impact table.

    Read marks and session events are scanned in full, because a session end or a read may fall outside the range.
    """
    impact_df = notif_impact_per_day(
        cleaning.clean_notifications(
            sources.events.read_days(schemas.NOTIFICATIONS, first, last)
        ),
        cleaning.clean_read_marks(sources.relational.read(schemas.READ_MARKS)),
        cleaning.clean_session_events(sources.events.read(schemas.SESSION_EVENTS)),
    )
    warehouse.replace_days(schemas.WAREHOUSE_IMPACT, impact_df, date_range(first, last))
