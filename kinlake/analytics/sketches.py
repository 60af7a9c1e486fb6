"""Approximate aggregations using bounded-size sketches. Only the sketches are shuffled, never the input rows."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    when,
)

from kinlake.functions.times import utc_date
from kinlake.operators.rows import drop_incomplete_rows, union_with_label
from kinlake.schemas import MESSAGES, NOTIFICATIONS, PURCHASES, SESSION_EVENTS, Table

# 2^14 HyperLogLog registers use at most 16 KiB per day and have a standard error of 0.8%.
HLL_REGISTER_BITS = 14
DAILY_USER_SKETCHES = Table(
    "daily_user_sketches", {"date": "date", "events": "bigint", "users": "binary"}
)

# A KLL sketch of this size retains about 100 KiB of observed durations and has a rank error below 0.1%.
KLL_SIZE = 4096
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Partition key of each table in the event store.
PARTITION_KEYS = {
    MESSAGES: "group_id",
    NOTIFICATIONS: "user_id",
    PURCHASES: "user_id",
    SESSION_EVENTS: "user_id",
}


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Aggregate cleaned session events by UTC date into an exact count and a mergeable HLL sketch of user ids."""
    return (
        drop_incomplete_rows(events, "event_time")
        .groupBy(utc_date("event_time").alias("date"))
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("user_id", HLL_REGISTER_BITS).alias("users"),
        )
    )


def estimate_active_users_between(
    sketches: DataFrame, first: date, last: date
) -> DataFrame:
    """Merge the daily sketches in an inclusive date range and return one row with the estimated distinct ``users``."""
    sketches_in_range = sketches.filter(col("date").between(first, last))
    return sketches_in_range.agg(
        hll_sketch_estimate(hll_union_agg("users")).alias("users")
    )


def approx_active_users(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate active users for each date with a sketch and for the trailing ``window_days`` ending on that date."""
    is_sketch_date = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("date", "age").alias("date"))
        .agg(
            F.sum(when(is_sketch_date, col("events"))).alias("events"),
            F.max(when(is_sketch_date, hll_sketch_estimate("users"))).alias(
                "daily_users"
            ),
            hll_sketch_estimate(hll_union_agg("users")).alias("monthly_users"),
        )
        .filter(col("events").isNotNull())
    )


def approx_session_percentiles(sessions: DataFrame) -> DataFrame:
    """Count sessions and estimate p50, p90 and p99 duration per start date, excluding negative durations."""
    daily_sketches = (
        sessions.filter(col("duration") >= 0)
        .groupBy("session_date")
        .agg(
            count("*").alias("sessions"),
            kll_sketch_agg_bigint("duration", KLL_SIZE).alias("sketch"),
        )
    )
    percentiles = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(q))
        for name, q in PERCENTILES.items()
    }
    return daily_sketches.withColumns(percentiles).drop("sketch")


def find_hot_keys(df: DataFrame, key_col: str, min_share: float = 0.005) -> DataFrame:
    """Find all non-empty keys that account for at least ``min_share`` of the rows, and none below half that share.

    A Misra-Gries sketch with ``20 / min_share`` counters has an error below ``min_share / 4`` regardless of row
    order, so a threshold of ``0.75 * min_share`` separates the two cases.
    """
    top_keys = call_function(
        "approx_top_k", col(key_col), lit(int(2 / min_share)), lit(int(20 / min_share))
    )
    summary = drop_incomplete_rows(df, key_col).agg(
        top_keys.alias("frequent"), count("*").alias("table_rows")
    )
    estimates = summary.select(
        inline("frequent").alias("hot_key", "estimated_rows"), "table_rows"
    )
    return estimates.filter(
        col("estimated_rows") >= 0.75 * min_share * col("table_rows")
    )


def approx_hot_keys(
    tables: Mapping[Table, DataFrame], min_share: float = 0.005
) -> DataFrame:
    """Find the hot partition keys (users or groups) in each raw event table."""
    return union_with_label(
        {
            table.name: find_hot_keys(df, PARTITION_KEYS[table], min_share)
            for table, df in tables.items()
        }
    )
