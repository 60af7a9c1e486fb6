"""Notification conversion funnels, purchase attribution and status history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lower,
    struct,
    when,
)

from kinlake.functions.numbers import is_finite, sum_or_zero
from kinlake.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR
from kinlake.gold.impact import CLICKED, NOTIFICATION_KEY
from kinlake.operators.ranking import first_per_key, last_per_key
from kinlake.operators.rows import drop_incomplete_rows, union_all
from kinlake.operators.timeline import asof_join, with_running_aggregates
from kinlake.runtime import checkpoint

SEND_COLUMNS = (*NOTIFICATION_KEY, "content", "notification_time")


def build_notification_funnel(
    notifications: DataFrame,
    events: DataFrame,
    purchases: DataFrame,
    visit_window_micros: int = MICROS_PER_HOUR,
    purchase_window_micros: int = MICROS_PER_DAY,
) -> DataFrame:
    """Count distinct sends per notification text at each funnel stage: sent, visited and converted.

    Takes raw tables because sends count regardless of state. One visit or purchase may match multiple sends.
    """
    sends = (
        drop_incomplete_rows(notifications, *SEND_COLUMNS)
        .groupBy("user_id", "content", "notification_time")
        .agg(count_distinct("notification_id").alias("sent"))
    )
    session_starts = drop_incomplete_rows(
        events, "user_id", "session_id", "event_time"
    ).filter(col("event_type") == "START")
    sales = drop_incomplete_rows(
        purchases, "user_id", "purchase_id", "purchase_time"
    ).filter(is_finite(col("amount")) & (col("amount") > 0))

    def join_next_event(
        left: DataFrame,
        left_time_col: str,
        right: DataFrame,
        right_time_col: str,
        tolerance: int,
    ) -> DataFrame:
        event_times = right.select("user_id", right_time_col).distinct()
        return asof_join(
            left,
            event_times,
            ["user_id"],
            left_time_col,
            right_time_col,
            ahead=True,
            tolerance=tolerance,
            reduced=True,
        )

    visits = checkpoint(
        join_next_event(
            sends,
            "notification_time",
            session_starts,
            "event_time",
            visit_window_micros,
        )
    )
    has_visit = isnotnull("event_time")
    outcomes = join_next_event(
        visits.filter(has_visit),
        "event_time",
        sales,
        "purchase_time",
        purchase_window_micros,
    )
    stages = {
        "sends": "notification_time",
        "visited": "event_time",
        "converted": "purchase_time",
    }
    stage_counts = [
        sum_or_zero(when(isnotnull(time_col), col("sent"))).alias(stage)
        for stage, time_col in stages.items()
    ]
    return (
        union_all([outcomes, visits.filter(~has_visit)])
        .groupBy("content")
        .agg(*stage_counts)
    )


def attribute_purchases(
    purchases: DataFrame,
    notifications: DataFrame,
    lookback_micros: int = 7 * MICROS_PER_DAY,
) -> DataFrame:
    """Attribute each cleaned purchase to the last clicked notification sent to the user within the lookback window.

    Purchases without a timestamp are dropped. Ties on send time are broken by smallest id, then smallest content.
    """
    clicks = (
        drop_incomplete_rows(notifications, *SEND_COLUMNS)
        .filter(col("state") == CLICKED)
        .select(*SEND_COLUMNS)
    )
    candidates = first_per_key(
        clicks, ["user_id", "notification_time"], ["notification_id", "content"]
    )
    valid_purchases = drop_incomplete_rows(purchases, "purchase_time")
    return asof_join(
        valid_purchases,
        candidates,
        ["user_id"],
        "purchase_time",
        "notification_time",
        tolerance=lookback_micros,
    ).select(
        "user_id",
        "purchase_id",
        "purchase_time",
        "amount",
        "notification_id",
        "content",
        "notification_time",
    )


def notification_snapshot_changes(
    notifications: DataFrame, old_cutoff: datetime, new_cutoff: datetime
) -> DataFrame:
    """Return the inserts and state updates between two point-in-time snapshots of the raw table.

    A row's effective time is ``modified_at``, falling back to its send time. Both snapshots are computed in a
    single aggregation to avoid a join.
    """
    changed_at = coalesce("modified_at", "notification_time")

    def get_latest_state_before(cutoff: datetime) -> Column:
        return F.max(
            when(changed_at < cutoff, struct(changed_at.alias("changed_at"), "state"))
        )

    return (
        drop_incomplete_rows(notifications, *NOTIFICATION_KEY, "state")
        .filter(changed_at < new_cutoff)
        .groupBy(*NOTIFICATION_KEY)
        .agg(
            get_latest_state_before(old_cutoff).alias("old"),
            get_latest_state_before(new_cutoff).alias("new"),
        )
        .filter(~col("new.state").eqNullSafe(col("old.state")))
        .select(
            *NOTIFICATION_KEY,
            when(col("old").isNull(), "insert").otherwise("update").alias("change"),
            col("old.state").alias("old_state"),
            col("new.state").alias("new_state"),
            "new.changed_at",
        )
    )


def clean_status_changes(read_marks: DataFrame) -> DataFrame:
    """Drop read marks missing a user, notification, timestamp or status, and lowercase the status."""
    valid_marks = drop_incomplete_rows(
        read_marks, *NOTIFICATION_KEY, "updated_at", "status"
    )
    return valid_marks.select(
        *NOTIFICATION_KEY, "updated_at", "id", lower("status").alias("status")
    )


def build_notification_status_history(read_marks: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of each notification's read status, with an open-ended current row.

    Timestamp ties are broken by highest id. Read marks that do not change the status do not start a new period.
    """
    deduplicated = last_per_key(
        clean_status_changes(read_marks), [*NOTIFICATION_KEY, "updated_at"], ["id"]
    )
    previous_agg = {"previous": (F.max, struct("updated_at", "status"))}
    transitions = with_running_aggregates(
        deduplicated, NOTIFICATION_KEY, "updated_at", previous_agg, inclusive=False
    ).filter(~col("status").eqNullSafe(col("previous.status")))
    valid_to_agg = {"valid_to": (F.min, col("updated_at"))}
    return with_running_aggregates(
        transitions,
        NOTIFICATION_KEY,
        "updated_at",
        valid_to_agg,
        ahead=True,
        inclusive=False,
    ).select(
        *NOTIFICATION_KEY,
        col("updated_at").alias("valid_from"),
        "valid_to",
        "status",
        col("valid_to").isNull().alias("is_current"),
    )
