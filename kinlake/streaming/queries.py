"""Entry points that run the streaming jobs on a directory of source tables.

Each processes the available files and returns the output table. Given the ``target`` of a previous run,
it resumes from that run's checkpoint; otherwise it starts a new run in the cluster's shared storage.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kinlake.runtime import scratch_folder
from kinlake.schemas import (
    API_REQUESTS,
    MESSAGES,
    NOTIFICATIONS,
    PURCHASES,
    READ_MARKS,
    SESSION_EVENTS,
    Table,
)
from kinlake.sources.stores import ParquetStore
from kinlake.streaming import jobs
from kinlake.streaming.sinks import LiveTable, Target


def stream_session_events_to_silver(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Clean and deduplicate incoming session events into silver, quarantining invalid rows."""
    return _run(
        jobs.session_events_to_silver,
        [SESSION_EVENTS],
        ParquetStore(spark, data_dir),
        target,
    )


def stream_user_activity(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Maintain the daily user activity table from the session, message and purchase streams."""
    return _run(
        jobs.user_activity,
        [SESSION_EVENTS, MESSAGES, PURCHASES],
        ParquetStore(spark, data_dir),
        target,
    )


def stream_sessions(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Track sessions, including open ones, from events that may arrive out of order."""
    return _run(jobs.sessions, [SESSION_EVENTS], ParquetStore(spark, data_dir), target)


def stream_notification_success(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Match sent notifications with read marks and maintain each notification's success status."""
    return _run(
        jobs.notification_success,
        [NOTIFICATIONS, READ_MARKS],
        ParquetStore(spark, data_dir),
        target,
    )


def stream_unread_counts(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Maintain the unread notification count per user."""
    return _run(jobs.unread_counts, [READ_MARKS], ParquetStore(spark, data_dir), target)


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Maintain revenue per hour and currency, deduplicating retried payments."""
    return _run(jobs.hourly_revenue, [PURCHASES], ParquetStore(spark, data_dir), target)


def stream_trending_groups(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Maintain the top ten groups by message count for each sliding 24-hour window."""
    return _run(jobs.trending_groups, [MESSAGES], ParquetStore(spark, data_dir), target)


def stream_message_upserts(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Validate writes from the API request stream and upsert them into the message table."""
    return _run(
        jobs.message_upserts, [API_REQUESTS], ParquetStore(spark, data_dir), target
    )


def _run(
    job: Callable[..., LiveTable],
    source_tables: Sequence[Table],
    store: ParquetStore,
    target: Target | None,
) -> DataFrame:
    target = target or Target(scratch_folder(store.spark, job.__name__))
    return job(*(store.stream(table) for table in source_tables), target).wait()
