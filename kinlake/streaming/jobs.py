"""Streaming jobs. Each takes raw input streams and shares its transformations with the corresponding batch job."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    when,
    window,
)

from kinlake.analytics.notifications import clean_status_changes
from kinlake.analytics.revenue import PURCHASE_KEY, deduplicate_purchases
from kinlake.functions.checks import get_failed_checks
from kinlake.functions.numbers import to_money
from kinlake.functions.times import MICROS_PER_HOUR, floor_timestamp, utc_date
from kinlake.gold.activity import user_activity_per_day
from kinlake.gold.impact import (
    CLICKED,
    NOTIFICATION_KEY,
    filter_read_marks,
    with_event_store_ids,
)
from kinlake.gold.sessions import compute_session_bounds
from kinlake.operators.copies import deduplicate_within_batches
from kinlake.operators.ranking import last_per_key, top_per_group
from kinlake.operators.rows import drop_incomplete_rows, union_all
from kinlake.records.upserts import WRITE_ORDER
from kinlake.records.validation import MESSAGE, filter_valid_records, validate
from kinlake.silver import cleaning
from kinlake.streaming.sinks import (
    ARRIVALS,
    LiveTable,
    Target,
    append_files,
    upsert_latest,
    maintain_summary,
)

# Micro-batches are skewed toward one date, so each date partition gets one write task per this many cores.
CORES_PER_DATE_WRITER = 8


def session_events_to_silver(events: DataFrame, target: Target) -> LiveTable:
    """Write deduplicated valid events partitioned by event date, and quarantine invalid ones with their errors."""
    checks = {
        "user_id": col("user_id") != "",
        "session_id": col("session_id") != "",
        "event_time": isnotnull("event_time"),
        "event_type": col("event_type").isin(*cleaning.SESSION_EVENT_TYPES),
    }
    invalid_df = events.withColumn("errors", get_failed_checks(checks)).filter(
        size("errors") > 0
    )

    valid_df = drop_incomplete_rows(cleaning.clean_session_events(events), "event_time")
    deduplicated_df = (
        deduplicate_within_batches(valid_df)
        .dropDuplicates()
        .withColumn("event_date", utc_date("event_time"))
    )
    writers_per_date = max(
        1, events.sparkSession.sparkContext.defaultParallelism // CORES_PER_DATE_WRITER
    )
    repartitioned_df = deduplicated_df.repartition(
        "event_date", pmod(F.hash(*events.columns), lit(writers_per_date))
    )

    silver = append_files(
        repartitioned_df, target, "silver", partition_by=["event_date"]
    )
    return LiveTable(
        [*silver.streams, *append_files(invalid_df, target, "quarantine").streams],
        silver.read,
    )


def user_activity(
    events: DataFrame, messages: DataFrame, purchases: DataFrame, target: Target
) -> LiveTable:
    """Maintain the daily user activity gold table. Late-arriving rows update their event date."""
    activity_df = user_activity_per_day(
        cleaning.clean_session_events(events),
        cleaning.clean_messages(messages),
        cleaning.clean_purchases(purchases),
    )
    return upsert_latest(activity_df, ["user_id", "date"], target, "user_activity")


def sessions(events: DataFrame, target: Target) -> LiveTable:
    """Track every session as ``complete``, ``open`` (no END yet) or ``orphan`` (no START yet)."""
    status = (
        when(isnull("session_start"), "orphan")
        .when(isnull("session_end"), "open")
        .otherwise("complete")
    )
    sessions_df = compute_session_bounds(
        cleaning.clean_session_events(events)
    ).withColumn("status", status)
    return upsert_latest(sessions_df, ["session_id"], target, "sessions")


def notification_success(
    notifications: DataFrame, marks: DataFrame, target: Target
) -> LiveTable:
    """Maintain each delivered notification's success status as sends and read marks arrive in any order.

    The streams are unioned and aggregated, which keeps one state row per notification, whereas a stream-stream
    join would buffer every row of both sides. An early read mark is held in state until its notification arrives.
    """
    sent_df = drop_incomplete_rows(
        cleaning.clean_notifications(notifications), "notification_time"
    )
    outcomes_df = (
        union_all([sent_df, with_event_store_ids(filter_read_marks(marks))])
        .groupBy(*NOTIFICATION_KEY)
        .agg(
            F.min("notification_time").alias("sent_at"),
            bool_or(col("state") == CLICKED).alias("clicked"),
            bool_or(isnotnull("status")).alias("is_read"),
            F.min("updated_at").alias("first_read_at"),
        )
        .filter(isnotnull("sent_at"))
        .withColumn("is_success", col("clicked") | col("is_read"))
    )
    return upsert_latest(outcomes_df, NOTIFICATION_KEY, target, "notification_success")


def unread_counts(marks: DataFrame, target: Target) -> LiveTable:
    """Maintain each user's total and unread notification counts and the time of the last status change."""

    def to_deltas(statuses_df: DataFrame, sign: int = 1) -> DataFrame:
        return statuses_df.select(
            "user_id",
            lit(sign).alias("notifications"),
            when(col("status") == "unread", sign).otherwise(0).alias("unread"),
            col("updated_at").alias("last_change"),
        )

    def aggregate_by_user(deltas_df: DataFrame) -> DataFrame:
        return deltas_df.groupBy("user_id").agg(
            F.sum("notifications").alias("notifications"),
            F.sum("unread").alias("unread"),
            F.max("last_change").alias("last_change"),
        )

    return maintain_summary(
        last_per_key(
            clean_status_changes(marks),
            NOTIFICATION_KEY,
            ["updated_at", "id"],
            count("*").alias(ARRIVALS),
        ),
        NOTIFICATION_KEY,
        target,
        "unread_counts",
        entry=to_deltas,
        reversal=partial(to_deltas, sign=-1),
        combine=aggregate_by_user,
    )


def hourly_revenue(purchases: DataFrame, target: Target) -> LiveTable:
    """Maintain revenue per UTC hour and currency, deduplicating retried payments to their first attempt.

    If an earlier attempt arrives late, the purchase is retracted from the hour it was previously counted in.
    """

    def to_deltas(payments_df: DataFrame, sign: int = 1) -> DataFrame:
        return payments_df.select(
            floor_timestamp("purchase_time", MICROS_PER_HOUR).alias("hour_start"),
            "currency",
            lit(sign).alias("purchases"),
            to_money(col("amount") * sign).alias("revenue"),
        )

    def aggregate_by_hour(deltas_df: DataFrame) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in ("purchases", "revenue")]
        return deltas_df.groupBy("hour_start", "currency").agg(*totals)

    revenue_table = maintain_summary(
        deduplicate_purchases(
            cleaning.clean_purchases(purchases), count("*").alias(ARRIVALS)
        ),
        PURCHASE_KEY,
        target,
        "hourly_revenue",
        entry=to_deltas,
        reversal=partial(to_deltas, sign=-1),
        combine=aggregate_by_hour,
    )
    return revenue_table.shown_as(
        lambda df: df.filter(col("purchases") > 0).withColumn(
            "revenue", col("revenue").cast("double")
        )
    )


def trending_groups(messages: DataFrame, target: Target, places: int = 10) -> LiveTable:
    """Maintain the top groups by distinct message count over a 24-hour window that slides every six hours.

    Counts only increase, so a group can enter the top N only in a micro-batch that changes its count. The
    stored rankings are therefore merged with each batch's top N instead of being fully recomputed.
    """
    keys = ["window_start", "group_id"]
    window_start = window("created_at", "24 hours", "6 hours")["start"].alias(
        "window_start"
    )
    valid_df = drop_incomplete_rows(cleaning.clean_messages(messages), "created_at")
    counts_df = (
        deduplicate_within_batches(
            valid_df.select(
                floor_timestamp("created_at", 6 * MICROS_PER_HOUR).alias("created_at"),
                "group_id",
                "message_id",
            )
        )
        .select(window_start, "group_id", "message_id")
        .dropDuplicates()
        .groupBy(*keys)
        .agg(count("*").alias("messages"))
    )

    def get_top_groups(df: DataFrame) -> DataFrame:
        ranked_df = top_per_group(
            df, ["window_start"], [desc("messages"), "group_id"], places
        )
        return ranked_df.select("window_start", "rank", "group_id", "messages")

    def merge_rankings(rankings_df: DataFrame) -> DataFrame:
        return get_top_groups(
            rankings_df.groupBy(*keys).agg(F.max("messages").alias("messages"))
        )

    return maintain_summary(
        counts_df,
        keys,
        target,
        "trending_groups",
        entry=get_top_groups,
        combine=merge_rankings,
    )


def message_upserts(requests: DataFrame, target: Target) -> LiveTable:
    """Upsert each message's latest valid write along with its write count, and quarantine invalid requests."""
    validated_df = validate(requests, MESSAGE)
    invalid_df = validated_df.filter(~col("is_valid")).select(
        "request_id", "received_at", "errors"
    )
    latest_df = last_per_key(
        filter_valid_records(validated_df),
        MESSAGE.key,
        WRITE_ORDER,
        count("*").alias("writes"),
    )
    table = upsert_latest(
        latest_df.select(*MESSAGE.columns, "request_id", "writes"),
        MESSAGE.key,
        target,
        "messages",
    )
    return LiveTable(
        [*table.streams, *append_files(invalid_df, target, "quarantine").streams],
        table.read,
    )
