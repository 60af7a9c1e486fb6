"""Predefined analytics queries over a directory of source tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from kinlake import defaults
from kinlake.analytics import (
    engagement,
    notifications,
    reports,
    revenue,
    sessions,
    sketches,
)
from kinlake.gold.impact import IMPACT_KEY, build_notification_outcomes
from kinlake.operators.rows import conform_to_schema, count_table_rows
from kinlake.schemas import (
    ACTIVITIES,
    GRAPH_NODES,
    GROUPS,
    LAKE_TABLES,
    MEMBERSHIPS,
    MESSAGES,
    NOTIFICATIONS,
    PURCHASES,
    READ_MARKS,
    RELATIONSHIPS,
    SESSION_EVENTS,
    USERS,
    WAREHOUSE_ACTIVITY,
    WAREHOUSE_IMPACT,
)
from kinlake.sources.lake import Lake, Layer
from kinlake.sources.warehouse import register_temp_views
from kinlake.views import Views


def avg_time_after_notification(
    spark: SparkSession, data_dir: str, days: int = 10
) -> DataFrame:
    """Return the average session minutes after a notification for the latest days (ten by default)."""
    return reports.avg_time_after_notification(
        Views(spark, data_dir).latest_impact(days), days
    )


def top_notification_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten notification texts by average subsequent session time."""
    return reports.top_notification_content(Views(spark, data_dir).impact())


def notification_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten days by share of notifications clicked or read."""
    views = Views(spark, data_dir)
    # The rate only needs the impact table's key columns, so skip rebuilding sessions.
    outcomes = build_notification_outcomes(
        views.silver(NOTIFICATIONS), views.silver(READ_MARKS)
    )
    return reports.notification_success_rate(outcomes.select(*IMPACT_KEY).distinct())


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty users by total spend, with their active days and average daily spend."""
    return reports.top_spenders(Views(spark, data_dir).activity())


def activity_since(
    spark: SparkSession, data_dir: str, first: date = defaults.PERIOD_START
) -> DataFrame:
    """Return daily user activity on or after a start date, ordered by message count descending."""
    return reports.activity_since(Views(spark, data_dir).activity(since=first), first)


def preview_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the daily activity table."""
    return reports.preview_activity(Views(spark, data_dir).activity())


def preview_notification_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the notification impact table."""
    return reports.preview_impact(Views(spark, data_dir).impact())


def warehouse_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the source and gold tables as temporary views and return their row counts."""
    views = Views(spark, data_dir)
    tables = {table.name: views.raw(table) for table in (*LAKE_TABLES, GRAPH_NODES)}
    gold_tables = {
        WAREHOUSE_ACTIVITY: views.activity(),
        WAREHOUSE_IMPACT: views.impact(),
    }
    tables.update(
        {table.name: conform_to_schema(df, table) for table, df in gold_tables.items()}
    )
    return count_table_rows(
        {name: spark.table(name) for name in register_temp_views(spark, tables)}
    )


def user_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time engagement features per user and active day."""
    return engagement.build_user_daily_features(Views(spark, data_dir).activity())


def user_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with group, friend and follower counts, activity and spend."""
    views = Views(spark, data_dir)
    return engagement.build_user_overview(
        views.raw(USERS),
        views.raw(MEMBERSHIPS),
        views.raw(RELATIONSHIPS),
        views.activity(),
    )


def group_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, senders, active members and new activities per group and day."""
    views = Views(spark, data_dir)
    return engagement.compute_group_daily_engagement(
        views.raw(GROUPS),
        views.raw(MEMBERSHIPS),
        views.raw(ACTIVITIES),
        views.silver(MESSAGES),
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active users and stickiness (DAU/MAU) for each day."""
    return engagement.rolling_active_users(
        Views(spark, data_dir).silver(SESSION_EVENTS)
    )


def signup_cohort_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = defaults.CUTOFF
) -> DataFrame:
    """Compute weekly retention for each weekly signup cohort."""
    views = Views(spark, data_dir)
    return engagement.compute_signup_cohort_retention(
        views.raw(USERS), views.silver(SESSION_EVENTS), cutoff
    )


def daily_time_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session time per user and day, excluding idle gaps and counting overlaps once."""
    return sessions.daily_time_online(Views(spark, data_dir).sessions())


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per day."""
    return sessions.peak_concurrent_sessions(Views(spark, data_dir).sessions())


def session_messages_and_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the message count and total spend during each session."""
    views = Views(spark, data_dir)
    return sessions.session_messages_and_spend(
        views.sessions(), views.silver(MESSAGES), views.silver(PURCHASES)
    )


def notification_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sends per notification text that led to a session within an hour, then a purchase within a day."""
    views = Views(spark, data_dir)
    return notifications.build_notification_funnel(
        views.raw(NOTIFICATIONS), views.raw(SESSION_EVENTS), views.raw(PURCHASES)
    )


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the last clicked notification sent to the user in the previous seven days."""
    views = Views(spark, data_dir)
    return notifications.attribute_purchases(
        views.silver(PURCHASES), views.silver(NOTIFICATIONS)
    )


def notification_snapshot_changes(
    spark: SparkSession, data_dir: str, cutoff: datetime = defaults.CUTOFF
) -> DataFrame:
    """The notifications that appeared or changed state in the week before the cut-off."""
    raw_notifications = Views(spark, data_dir).raw(NOTIFICATIONS)
    return notifications.notification_snapshot_changes(
        raw_notifications, cutoff - timedelta(weeks=1), cutoff
    )


def notification_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each notification's read status."""
    return notifications.build_notification_status_history(
        Views(spark, data_dir).raw(READ_MARKS)
    )


def revenue_by_product_and_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, refunds and buyers by currency, month and product type, with subtotals."""
    return revenue.compute_revenue_by_product_and_currency(
        Views(spark, data_dir).silver(PURCHASES)
    )


def purchase_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of at least five rapid purchases by one user, a sign of card-testing fraud."""
    return revenue.purchase_bursts(Views(spark, data_dir).silver(PURCHASES))


def approx_active_users(
    spark: SparkSession, data_dir: str, day: date = defaults.RUN_DATE
) -> DataFrame:
    """Write one HyperLogLog sketch per day, then estimate daily and 30-day active users from the stored sketches."""
    lake = Lake.scratch(spark)
    table = sketches.DAILY_USER_SKETCHES
    lake.write(
        Layer.GOLD,
        table,
        sketches.daily_user_sketches(Views(spark, data_dir).silver(SESSION_EVENTS)),
        day,
    )
    return sketches.approx_active_users(lake.read(Layer.GOLD, table, day))


def approx_session_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of session duration per day."""
    return sketches.approx_session_percentiles(Views(spark, data_dir).sessions())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and groups that account for at least 0.5% of an event table's rows."""
    views = Views(spark, data_dir)
    return sketches.approx_hot_keys(
        {table: views.raw(table) for table in sketches.PARTITION_KEYS}
    )
