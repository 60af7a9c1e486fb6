"""User and group engagement metrics over time.

Window functions in this module run on one row per user and day, so window partition size is bounded by the
number of calendar days, even for the most active users.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    trunc,
    unix_date,
    when,
)

from kinlake.functions.ids import uuid5_key
from kinlake.functions.numbers import to_money, sum_or_zero
from kinlake.functions.times import parse_timestamp_lenient, utc_date
from kinlake.gold.activity import activity_per_user
from kinlake.graph.edges import (
    FOLLOW,
    FRIEND,
    add_reverse_edges,
    get_directed_edges,
    get_undirected_edges,
)
from kinlake.operators.rows import drop_incomplete_rows, union_all

DAYS_PER_WEEK = 7
DAYS_PER_FOUR_WEEKS = 28
DAYS_PER_MONTH = 30


def build_user_daily_features(activity: DataFrame) -> DataFrame:
    """Compute rolling sums, recency and streaks for each row of the daily activity table.

    Features never depend on later dates, so they can be used for training without leaking future data.
    """
    day = col("day")
    user_window = Window.partitionBy("user_id").orderBy(day)
    window_7d = user_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    window_28d = user_window.rangeBetween(1 - DAYS_PER_FOUR_WEEKS, 0)
    streak_start = F.max(when(~col("days_since_previous").eqNullSafe(1), day)).over(
        user_window
    )
    return (
        activity.withColumns(
            {"day": unix_date("date"), "spend": to_money(col("total_money_spend"))}
        )
        .withColumn("days_since_previous", day - lag(day).over(user_window))
        .select(
            "user_id",
            "date",
            F.sum("total_nbr_connexion").over(window_7d).alias("sessions_7d"),
            F.sum("total_message_send_this_day").over(window_7d).alias("messages_7d"),
            F.sum("spend").over(window_28d).cast("double").alias("spend_28d"),
            count("*").over(window_28d).cast("int").alias("active_days_28d"),
            "days_since_previous",
            (day - streak_start + 1).alias("streak_days"),
        )
    )


def build_user_overview(
    users: DataFrame,
    memberships: DataFrame,
    relationships: DataFrame,
    activity: DataFrame,
) -> DataFrame:
    """Return one row per user with group, friend and follower counts, activity and spend from all three stores."""
    user_ids_by_metric = {
        "group_count": drop_incomplete_rows(memberships, "groups_id", "users_id")
        .distinct()
        .select("users_id"),
        "friends": add_reverse_edges(
            get_undirected_edges(relationships, FRIEND)
        ).select("src"),
        "followers": get_directed_edges(relationships, FOLLOW).select("dst"),
    }
    connection_counts = (
        union_all(
            ids.toDF("id").withColumn(metric, lit(True))
            for metric, ids in user_ids_by_metric.items()
        )
        .groupBy("id")
        .agg(*(count(metric).alias(metric) for metric in user_ids_by_metric))
    )
    activity_totals = activity_per_user(activity).withColumnRenamed(
        "user_id", "user_uuid"
    )
    return (
        users.select("id", uuid5_key("user", "id").alias("user_uuid"))
        .join(connection_counts, "id", "left")
        .join(activity_totals, "user_uuid", "left")
        .withColumn("total_spent", col("spend").cast("double"))
        .select(
            "id",
            "user_uuid",
            *user_ids_by_metric,
            "active_days",
            "last_active",
            "messages",
            "total_spent"
        )
        .fillna(0)
    )


def compute_group_daily_engagement(
    groups: DataFrame,
    memberships: DataFrame,
    activities: DataFrame,
    messages: DataFrame,
) -> DataFrame:
    """Count cleaned messages, senders, member senders and new activities per known group and day.

    Messages are pre-aggregated by group, sender and day to avoid skew from very large groups.
    """
    valid_memberships = drop_incomplete_rows(
        memberships, "groups_id", "users_id"
    ).distinct()
    member_keys = valid_memberships.select(
        uuid5_key("group", "groups_id").alias("group_uuid"),
        uuid5_key("user", "users_id").alias("user_id"),
        lit(True).alias("is_member"),
    )
    sender_message_counts = (
        drop_incomplete_rows(messages, "created_at")
        .groupBy(
            col("group_id").alias("group_uuid"),
            "user_id",
            utc_date("created_at").alias("date"),
        )
        .agg(count("*").alias("messages"))
        .join(member_keys, ["group_uuid", "user_id"], "left")
    )
    activity_counts = (
        drop_incomplete_rows(activities, "group_id", "title", "created_at")
        .groupBy("group_id", utc_date("created_at").alias("date"))
        .agg(count("*").alias("activities"))
        .select(
            uuid5_key("group", "group_id").alias("group_uuid"), "date", "activities"
        )
    )
    daily_totals = (
        union_all([sender_message_counts, activity_counts])
        .groupBy("group_uuid", "date")
        .agg(
            sum_or_zero("messages").alias("messages"),
            count("user_id").alias("senders"),
            count("is_member").alias("member_senders"),
            sum_or_zero("activities").alias("activities_created"),
        )
    )
    group_sizes = valid_memberships.groupBy(col("groups_id").alias("group_id")).agg(
        count("*").alias("members")
    )
    group_keys = groups.select(
        col("id").alias("group_id"), uuid5_key("group", "id").alias("group_uuid")
    )
    return daily_totals.join(
        group_keys.join(group_sizes, "group_id", "left").fillna(0, ["members"]),
        "group_uuid",
    ).select(
        "group_id",
        "date",
        "messages",
        "senders",
        "member_senders",
        "members",
        "activities_created",
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active users for each date with a cleaned session event.

    Each active day starts an interval that lasts until the user's next active day. Intervals are counted by start
    date and length before being exploded, so the exploded size depends on the date range, not the user count.
    """
    days_to_next = datediff(
        lead("since").over(Window.partitionBy("user_id").orderBy("since")), "since"
    )
    interval_counts = (
        drop_incomplete_rows(events, "event_time")
        .select("user_id", utc_date("event_time").alias("since"))
        .distinct()
        .withColumn("days", least(days_to_next, lit(DAYS_PER_MONTH)))
        .groupBy("since", "days")
        .count()
    )
    window_days = {
        "daily_users": 1,
        "weekly_users": DAYS_PER_WEEK,
        "monthly_users": DAYS_PER_MONTH,
    }
    return (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("since", "age").alias("date"))
        .agg(
            *(
                F.sum(when(col("age") < days, col("count"))).alias(name)
                for name, days in window_days.items()
            )
        )
        .filter(col("daily_users") > 0)
        .withColumn("stickiness", col("daily_users") / col("monthly_users"))
    )


def compute_signup_cohort_retention(
    users: DataFrame, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute the share of each weekly signup cohort with a cleaned session event in each week from signup onward."""
    signups = users.select(
        "id", parse_timestamp_lenient(col("created_at")).alias("created_at")
    )
    cohorts = signups.filter(col("created_at") <= cutoff).select(
        uuid5_key("user", "id").alias("user_id"),
        trunc(utc_date("created_at"), "week").alias("cohort_week"),
    )
    week = trunc(utc_date("event_time"), "week").alias("week")
    active_weeks = (
        drop_incomplete_rows(events, "event_time").select("user_id", week).distinct()
    )
    week_number = (datediff("week", "cohort_week") / DAYS_PER_WEEK).cast("int")
    retained_counts = (
        cohorts.join(active_weeks, "user_id")
        .filter(col("week") >= col("cohort_week"))
        .groupBy("cohort_week", week_number.alias("week_number"))
        .agg(count("*").alias("active_users"))
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(count("*").alias("cohort_size"))
    retention = (col("active_users") / col("cohort_size")).alias("retention")
    return retained_counts.join(cohort_sizes, "cohort_week").select(
        "cohort_week", "week_number", "cohort_size", "active_users", retention
    )
