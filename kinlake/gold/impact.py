"""Notification success and same-day attribution of subsequent session time."""

from uuid import UUID

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, unix_micros, when

from kinlake.functions.ids import EVENT_STORE_NAMESPACE, uuid5_key
from kinlake.functions.numbers import floor_div, sum_or_zero
from kinlake.functions.text import is_full_match
from kinlake.functions.times import MICROS_PER_HOUR, utc_date
from kinlake.gold.sessions import reconstruct_sessions
from kinlake.operators.joins import skew_join
from kinlake.operators.rows import drop_incomplete_rows, union_all

CLICKED = "CLICKED"
NOTIFICATION_KEY = ("user_id", "notification_id")
IMPACT_KEY = ("user_id", "content_notif", "notif_date", "is_success")


def filter_read_marks(marks_df: DataFrame) -> DataFrame:
    """Keep read marks that have a user ID, a notification ID and a status of "read" (case-insensitive)."""
    return drop_incomplete_rows(marks_df, *NOTIFICATION_KEY).filter(
        is_full_match(col("status"), "(?i)read")
    )


def with_event_store_ids(
    marks_df: DataFrame, namespace: UUID = EVENT_STORE_NAMESPACE
) -> DataFrame:
    """Replace the integer user and notification IDs with the corresponding event store UUIDs."""
    return marks_df.withColumns(
        {
            key: uuid5_key(key.removesuffix("_id"), key, namespace)
            for key in NOTIFICATION_KEY
        }
    )


def attach_read_state(
    notifications_df: DataFrame,
    marks_df: DataFrame,
    namespace: UUID = EVENT_STORE_NAMESPACE,
) -> DataFrame:
    """Add ``is_success`` to the cleaned notifications, true if clicked or ever marked as read.

    Read marks are deduplicated on the join key first to prevent join fan-out.
    """
    read_keys_df = with_event_store_ids(
        filter_read_marks(marks_df).select(*NOTIFICATION_KEY).distinct(), namespace
    )
    joined_df = skew_join(
        notifications_df,
        read_keys_df.withColumn("is_read", lit(True)),
        NOTIFICATION_KEY,
        "left",
    )
    is_success = (col("state") == CLICKED) | isnotnull("is_read")
    return joined_df.select(*notifications_df.columns, is_success.alias("is_success"))


def build_notification_outcomes(
    notifications_df: DataFrame,
    marks_df: DataFrame,
    namespace: UUID = EVENT_STORE_NAMESPACE,
) -> DataFrame:
    """Drop notifications without a timestamp and add the ``IMPACT_KEY`` columns."""
    outcomes_df = attach_read_state(
        drop_incomplete_rows(notifications_df, "notification_time"), marks_df, namespace
    )
    return outcomes_df.withColumns(
        {"content_notif": col("content"), "notif_date": utc_date("notification_time")}
    )


def count_sends(
    notifications_df: DataFrame,
    marks_df: DataFrame,
    namespace: UUID = EVENT_STORE_NAMESPACE,
) -> DataFrame:
    """Count notification rows (``sent``) per impact key and timestamp (``at``).

    Pre-aggregating redeliveries and bulk sends to one user reduces skew, as a window partition cannot be split.
    """
    return (
        build_notification_outcomes(notifications_df, marks_df, namespace)
        .groupBy(*IMPACT_KEY, col("notification_time").alias("at"))
        .agg(count("*").alias("sent"))
    )


def sum_session_duration_after_sends(
    sends_df: DataFrame, sessions_df: DataFrame
) -> DataFrame:
    """Sum the duration of sessions following each send, weighted by send count and grouped by impact key.

    A session's full duration is attributed if it has the same user and starts at or after the notification
    on the same UTC date. A join would produce notifications x sessions rows for highly active users. Instead,
    the inputs are unioned and two running sums are computed in descending time order: one within each user
    and hour, and one over the hourly totals for each user and day.
    """
    session_starts_df = sessions_df.select(
        "user_id",
        col("session_date").alias("notif_date"),
        col("session_start").alias("at"),
        "duration",
    )
    user_hour_window = Window.partitionBy("user_id", "hour").orderBy(desc("at"))
    hourly_df = (
        union_all([sends_df, session_starts_df])
        .withColumn("hour", floor_div(unix_micros("at"), MICROS_PER_HOUR))
        .withColumn("earned", col("sent") * F.sum("duration").over(user_hour_window))
        .groupBy(*IMPACT_KEY, "hour")
        .agg(*(F.sum(name).alias(name) for name in ("sent", "earned", "duration")))
    )
    user_day_window = Window.partitionBy("user_id", "notif_date").orderBy(desc("hour"))
    later_hours_window = user_day_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        hourly_df.withColumn(
            "earned_later", col("sent") * F.sum("duration").over(later_hours_window)
        )
        .filter(isnotnull("sent"))
        .groupBy(*IMPACT_KEY)
        .agg(
            (sum_or_zero("earned") + sum_or_zero("earned_later")).alias(
                "time_spend_after_success"
            )
        )
    )


def notif_impact_per_day(
    notifications_df: DataFrame,
    marks_df: DataFrame,
    events_df: DataFrame,
    namespace: UUID = EVENT_STORE_NAMESPACE,
    only_successful: bool = False,
) -> DataFrame:
    """Aggregate the three cleaned tables to one row per user, notification content, UTC date and success flag.

    ``time_spend_after_success`` sums the session time after each notification in microseconds, so sending the
    same content twice counts a later session twice. With ``only_successful``, unsuccessful notifications are
    kept with zero attributed time.
    """
    impact_df = sum_session_duration_after_sends(
        count_sends(notifications_df, marks_df, namespace),
        reconstruct_sessions(events_df),
    )
    if not only_successful:
        return impact_df
    attributed_time = when(
        col("is_success"), col("time_spend_after_success")
    ).otherwise(0)
    return impact_df.withColumn("time_spend_after_success", attributed_time)
