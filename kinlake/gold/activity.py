"""Sessions, active time, messages and spend per user and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from kinlake.functions.numbers import to_money, sum_or_zero
from kinlake.functions.times import elapsed_micros, utc_date
from kinlake.operators.copies import deduplicate_within_batches
from kinlake.operators.rows import drop_incomplete_rows, union_all


def user_activity_per_day(
    events_df: DataFrame, messages_df: DataFrame, purchases_df: DataFrame
) -> DataFrame:
    """Return one row per user and UTC date found in any of the three cleaned batch or streaming inputs.

    * ``total_nbr_connexion``: number of sessions with an event that day, including incomplete sessions.
    * ``total_spend_time``: microseconds between the day's first and last session events, including idle time.
    * ``total_message_send_this_day``: number of messages sent.
    * ``total_money_spend``: exact sum of amounts rounded to cents, including refunds, without currency conversion.

    The inputs are unioned and aggregated once. Three aggregations and two outer joins would require more
    shuffles and are not supported in streaming.
    """
    activity_dfs = [
        _build_session_activity_rows(_with_date(events_df, "event_time")),
        _with_date(messages_df, "created_at").select(
            "user_id", "date", lit(1).alias("messages")
        ),
        _with_date(purchases_df, "purchase_time").select(
            "user_id", "date", to_money(col("amount")).alias("spend")
        ),
    ]
    active_micros = elapsed_micros(F.min("first_event"), F.max("last_event"))
    return (
        union_all(activity_dfs)
        .groupBy("user_id", "date")
        .agg(
            sum_or_zero("sessions").cast("int").alias("total_nbr_connexion"),
            coalesce(active_micros, lit(0)).alias("total_spend_time"),
            sum_or_zero("messages").cast("int").alias("total_message_send_this_day"),
            sum_or_zero("spend").cast("double").alias("total_money_spend"),
        )
    )


def activity_per_user(activity_df: DataFrame) -> DataFrame:
    """Aggregate daily activity into totals per user. ``spend`` is an exact decimal."""
    return activity_df.groupBy("user_id").agg(
        count("*").alias("active_days"),
        F.max("date").alias("last_active"),
        F.sum("total_nbr_connexion").alias("sessions"),
        F.sum("total_message_send_this_day").alias("messages"),
        F.sum(to_money(col("total_money_spend"))).alias("spend"),
    )


def _with_date(df: DataFrame, timestamp_col: str) -> DataFrame:
    return drop_incomplete_rows(df, timestamp_col).withColumn(
        "date", utc_date(timestamp_col)
    )


def _build_session_activity_rows(events_df: DataFrame) -> DataFrame:
    """Build activity rows with event timestamps, counting each session once per user and day.

    The shuffle key includes the session ID to avoid data skew from highly active users.
    """
    keys = ["user_id", "date", "session_id"]
    session_count = lit(1).alias("sessions")
    event_time = col("event_time")
    if not events_df.isStreaming:
        bounds = [
            F.min(event_time).alias("first_event"),
            F.max(event_time).alias("last_event"),
        ]
        return events_df.groupBy(*keys).agg(session_count, *bounds).drop("session_id")
    # The streaming query supports only one aggregation, but deduplication is allowed before it.
    sessions_df = (
        deduplicate_within_batches(events_df.select(*keys))
        .dropDuplicates()
        .select("user_id", "date", session_count)
    )
    event_times_df = events_df.select(
        "user_id",
        "date",
        event_time.alias("first_event"),
        event_time.alias("last_event"),
    )
    return union_all([sessions_df, event_times_df])
