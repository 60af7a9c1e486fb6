"""Daily pipeline, from source extraction to warehouse load and backup."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from kinlake.functions.times import end_of_day, start_of_day, utc_date
from kinlake.operators.rows import drop_incomplete_rows
from kinlake.plans import audit
from kinlake.plans.extract import extract_days, extract_stores
from kinlake.plans.refine import (
    bronze_to_silver,
    build_gold,
    clean_days,
    load_warehouse,
)
from kinlake.runtime import run_concurrently
from kinlake.schemas import LAKE_TABLES, READ_MARKS
from kinlake.sources.lake import Lake, Layer
from kinlake.sources.stores import Sources, mark_digests
from kinlake.sources.warehouse import Warehouse


def run_daily(
    sources: Sources,
    lake: Lake,
    warehouse: Warehouse,
    day: date,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Extract, clean, build gold, load and back up one run date, and return the stored row counts.

    ``cutoff`` defaults to midnight at the end of the day. Stages run sequentially and each write overwrites
    its own directory, so a failed run can safely be retried.
    """
    cutoff = cutoff or end_of_day(day)
    stale_days = find_stale_read_mark_days(sources, lake, day, cutoff)

    extract_jobs = [partial(extract_stores, sources, lake, day)]
    cleaning_jobs = [partial(bronze_to_silver, lake, LAKE_TABLES, day, cutoff)]
    if stale_days:
        extract_jobs.append(
            partial(extract_days, sources, lake, READ_MARKS, stale_days)
        )
        cleaning_jobs.append(partial(clean_days, lake, READ_MARKS, stale_days))

    bronze_counts, *_ = run_concurrently(lake.spark, extract_jobs)
    run_concurrently(lake.spark, cleaning_jobs)
    build_gold(lake, day, marks_before=cutoff)
    load_warehouse(lake, warehouse, day)
    return audit.count_run_rows(lake, warehouse, day, bronze_counts)


def find_stale_read_mark_days(
    sources: Sources, lake: Lake, day: date, cutoff: datetime
) -> list[date]:
    """The other days that begin before the cut-off and whose read marks in silver differ from the source's.

    A notification read last week is still a success today, so the run has to catch up: the first time, after an
    outage, and when marks came late, were deleted, or moved to another day by an update.
    """
    silver_df = lake.read_days(
        Layer.SILVER, READ_MARKS, lake.stored_days(Layer.SILVER, READ_MARKS)
    )
    digests_df = drop_incomplete_rows(
        sources.relational.read_mark_digests(), "status"
    ).union(mark_digests(silver_df))
    unmatched_df = (
        digests_df.groupBy(*digests_df.columns).count().filter(col("count") == 1)
    )
    date_rows = (
        unmatched_df.select(explode(array(utc_date("first_at"), utc_date("last_at"))))
        .distinct()
        .collect()
    )
    return sorted(
        stale_day
        for (stale_day,) in date_rows
        if stale_day != day and start_of_day(stale_day) < cutoff
    )
