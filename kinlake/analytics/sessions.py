"""Time online, concurrency and in-session activity metrics for complete sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from kinlake.functions.numbers import floor_div, to_money, sum_or_zero
from kinlake.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    add_micros,
    utc_date,
)
from kinlake.operators.rows import drop_incomplete_rows, union_all
from kinlake.operators.timeline import (
    with_running_aggregates,
    split_intervals,
    explode_interval_deltas,
)

SESSION_BOUND_COLUMNS = ("session_start", "session_end")


def daily_time_online(sessions: DataFrame) -> DataFrame:
    """Compute the microseconds with at least one open session per user and UTC date.

    Sessions are split at hour boundaries so each user and hour can be processed independently. Within an hour,
    a session contributes only time not covered by earlier sessions. Segments spanning a full day are not split
    further because they already determine that day's total.
    """
    start, end = (unix_micros(bound) for bound in SESSION_BOUND_COLUMNS)
    daily_segments = split_intervals(sessions, *SESSION_BOUND_COLUMNS, MICROS_PER_DAY)
    segments = split_intervals(
        daily_segments,
        *SESSION_BOUND_COLUMNS,
        when(end - start == MICROS_PER_DAY, MICROS_PER_DAY).otherwise(MICROS_PER_HOUR)
    )
    user_hour_window = Window.partitionBy(
        "user_id", floor_div(start, MICROS_PER_HOUR)
    ).orderBy(start)
    previous_max_end = F.max(end).over(
        user_hour_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.withColumn(
            "added", greatest(end - greatest(start, previous_max_end), lit(0))
        )
        .groupBy("user_id", utc_date("session_start").alias("date"))
        .agg(least(F.sum("added"), lit(MICROS_PER_DAY)).alias("time_online"))
    )


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Return the peak number of concurrent sessions per UTC date and the earliest time it was reached.

    Sessions are split at midnight, so each date's count starts at zero. Starts and ends with the same
    timestamp cancel out before the running sum, which is parallelized over one-minute buckets.
    """
    deltas = split_intervals(sessions, *SESSION_BOUND_COLUMNS, MICROS_PER_DAY).select(
        utc_date("session_start").alias("date"),
        explode_interval_deltas(up=col("session_start"), down=col("session_end")),
    )
    net_deltas = deltas.groupBy("date", "at").agg(F.sum("step").alias("step"))
    concurrency = with_running_aggregates(
        net_deltas,
        ["date"],
        "at",
        {"open": (F.sum, col("step"))},
        slice_width=MICROS_PER_MINUTE,
    )
    earliest_peak = F.min(struct(-col("open"), "at"))
    return concurrency.groupBy("date").agg(
        F.max("open").alias("peak_sessions"), earliest_peak["at"].alias("peak_time")
    )


def session_messages_and_spend(
    sessions: DataFrame, messages: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Aggregate the user's cleaned messages and purchases between each session's start and end, inclusive.

    Sessions can overlap, so a range join could cause unbounded fan-out. Instead, the user's running totals
    just before the session start are subtracted from those at the session end.
    """
    message_counts = _aggregate_by_user_and_timestamp(
        messages, "created_at", count("*").alias("messages")
    )
    spend = F.sum(to_money(col("amount"))).alias("spend")
    purchase_totals = _aggregate_by_user_and_timestamp(
        purchases, "purchase_time", count("*").alias("purchases"), spend
    )
    before_start = add_micros("session_start", -1)
    boundaries = sessions.select(
        "session_id",
        "user_id",
        explode_interval_deltas(
            up=greatest("session_end", before_start), down=before_start
        ),
    )

    measures = ("messages", "purchases", "spend")
    running_aggs = {name: (F.sum, col(name)) for name in measures}
    return (
        with_running_aggregates(
            union_all([boundaries, message_counts, purchase_totals]),
            ["user_id"],
            "at",
            running_aggs,
            wanted=isnotnull("step"),
        )
        .groupBy("session_id", "user_id")
        .agg(*(sum_or_zero(col(name) * col("step")).alias(name) for name in measures))
        .withColumn("spend", col("spend").cast("double"))
    )


def _aggregate_by_user_and_timestamp(
    df: DataFrame, time_col: str, *aggs: Column
) -> DataFrame:
    return (
        drop_incomplete_rows(df, time_col)
        .groupBy("user_id", col(time_col).alias("at"))
        .agg(*aggs)
    )
