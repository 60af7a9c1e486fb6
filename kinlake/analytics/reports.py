"""Standard analyst reports. Each takes a gold table from either the lake or the warehouse.

Averages and rates are rounded from exact values and every ranking has a tie-breaker, so results are
deterministic across clusters.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from kinlake.functions.numbers import WIDE_INTEGER_TYPE, rounded_ratio
from kinlake.functions.times import MICROS_PER_MINUTE
from kinlake.gold.activity import activity_per_user
from kinlake.gold.impact import IMPACT_KEY
from kinlake.operators.rows import conform_to_schema
from kinlake.schemas import NOTIFICATION_IMPACT


def avg_time_after_notification(impact: DataFrame, days: int = 10) -> DataFrame:
    """Return the average session time after a notification for the latest days, weighting gold rows equally."""
    return (
        conform_to_schema(impact, NOTIFICATION_IMPACT)
        .groupBy("notif_date")
        .agg(_avg_duration_minutes().alias("avg_time_spent_minutes"))
        .orderBy(desc("notif_date"))
        .limit(days)
    )


def top_notification_content(impact: DataFrame, texts: int = 10) -> DataFrame:
    """Return the top notification texts by average subsequent session time; ``nb_notifs`` counts their gold rows."""
    return (
        conform_to_schema(impact, NOTIFICATION_IMPACT)
        .groupBy("content_notif")
        .agg(
            count("*").alias("nb_notifs"),
            _avg_duration_minutes().alias("avg_time_minutes"),
        )
        .orderBy(desc("avg_time_minutes"), "content_notif")
        .limit(texts)
    )


def notification_success_rate(impact: DataFrame, days: int = 10) -> DataFrame:
    """Return the days with the highest success percentage; ``seen`` counts the successful gold rows."""
    return (
        impact.groupBy("notif_date")
        .agg(count_if("is_success").alias("seen"), count("*").alias("total"))
        .withColumn("success_rate", rounded_ratio(col("seen") * 100, col("total")))
        .orderBy(desc("success_rate"), "notif_date")
        .limit(days)
    )


def top_spenders(activity: DataFrame, users: int = 20) -> DataFrame:
    """Return the top users by total spend. The daily average includes active days without a purchase."""
    top_users = (
        activity_per_user(activity).orderBy(desc("spend"), "user_id").limit(users)
    )
    return top_users.select(
        "user_id",
        col("spend").cast("double").alias("total_spent"),
        "active_days",
        rounded_ratio(col("spend"), col("active_days")).alias("avg_spent_per_day"),
    )


def activity_since(activity: DataFrame, first: date) -> DataFrame:
    """Return daily activity on or after ``first``, ordered by message count descending.

    Most rows have zero messages, so the secondary sort keys prevent partition skew during the sort.
    """
    recent_activity = activity.filter(col("date") >= first)
    return recent_activity.orderBy(
        desc("total_message_send_this_day"), "user_id", "date"
    )


def preview_activity(activity: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` rows of the daily activity table, ordered by key."""
    return activity.orderBy("user_id", "date").limit(num_rows)


def preview_impact(impact: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` rows of the notification impact table, ordered by key."""
    return impact.orderBy(*IMPACT_KEY).limit(num_rows)


def _avg_duration_minutes() -> Column:
    total_micros = F.sum(col("time_spend_after_success").cast(WIDE_INTEGER_TYPE))
    return rounded_ratio(
        total_micros, count("*").cast(WIDE_INTEGER_TYPE) * MICROS_PER_MINUTE
    )
