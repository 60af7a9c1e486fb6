"""Session reconstruction from START and END events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from kinlake.functions.times import elapsed_micros, utc_date
from kinlake.operators.rows import drop_incomplete_rows


def compute_session_bounds(events_df: DataFrame) -> DataFrame:
    """Return each session's earliest START, that event's user and the latest END from the cleaned events.

    A missing bound is null, and ties between START events are broken by the lowest user ID. A single
    aggregation computes both bounds, which requires only one scan and shuffle and also works in streaming.
    """
    is_start = col("event_type") == "START"
    bounds_df = (
        drop_incomplete_rows(events_df, "event_time")
        .groupBy("session_id")
        .agg(
            F.min(when(is_start, struct("event_time", "user_id"))).alias("opening"),
            F.max(when(~is_start, col("event_time"))).alias("session_end"),
        )
    )
    return bounds_df.select(
        "session_id",
        "opening.user_id",
        col("opening.event_time").alias("session_start"),
        "session_end",
        elapsed_micros("opening.event_time", "session_end").alias("duration"),
    )


def reconstruct_sessions(events_df: DataFrame) -> DataFrame:
    """Return complete sessions with their UTC start date. Clock skew can produce negative durations."""
    complete_df = compute_session_bounds(events_df).filter(col("duration").isNotNull())
    return complete_df.withColumn("session_date", utc_date("session_start"))
