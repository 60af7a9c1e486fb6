"""Predefined gold queries over a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinlake import defaults, schemas
from kinlake.functions.times import end_of_day
from kinlake.gold import impact, sessions
from kinlake.plans import refine
from kinlake.sources.lake import Lake, Layer
from kinlake.sources.stores import ParquetStore
from kinlake.views import Views


def user_activity_per_day(
    spark: SparkSession, data_dir: str, day: date = defaults.RUN_DATE
) -> DataFrame:
    """Build, write and return the gold table of sessions, active time, messages and spend per user and day."""
    lake = Lake.scratch(spark)
    refine.load_source_to_silver(
        ParquetStore(spark, data_dir),
        lake,
        refine.ACTIVITY_INPUTS,
        day,
        end_of_day(day),
    )
    refine.build_user_activity(lake, day)
    return lake.read(Layer.GOLD, schemas.USER_ACTIVITY, day)


def notif_impact_per_day(
    spark: SparkSession, data_dir: str, day: date = defaults.RUN_DATE
) -> DataFrame:
    """Build, write and return the gold table of notification success and subsequent session time."""
    lake = Lake.scratch(spark)
    refine.load_source_to_silver(
        ParquetStore(spark, data_dir), lake, refine.IMPACT_INPUTS, day, end_of_day(day)
    )
    refine.build_notification_impact(lake, day)
    return lake.read(Layer.GOLD, schemas.NOTIFICATION_IMPACT, day)


def notif_impact_successful_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notification impact, attributing session time only to clicked or read notifications."""
    return Views(spark, data_dir).impact(only_successful=True)


def reconstruct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user, bounds, duration and date of each session with both a START and an END event."""
    return Views(spark, data_dir).sessions()


def session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest START and latest END for each session, including incomplete sessions."""
    return sessions.compute_session_bounds(
        Views(spark, data_dir).silver(schemas.SESSION_EVENTS)
    )


def attach_read_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delivered notifications, flagging those clicked or marked as read in the relational store."""
    views = Views(spark, data_dir)
    return impact.attach_read_state(
        views.silver(schemas.NOTIFICATIONS), views.silver(schemas.READ_MARKS)
    )
