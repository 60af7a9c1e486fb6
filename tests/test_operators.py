import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    spark_partition_id,
    timestamp_micros,
    when,
    xxhash64,
)

from kinlake.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE
from kinlake.operators.copies import deduplicate_within_batches
from kinlake.operators.joins import (
    BROADCAST_ROW_LIMIT,
    broadcast_if_small,
    fan_out_join,
    skew_join,
)
from kinlake.operators.ranking import (
    first_per_key,
    explode_positions,
    last_per_key,
    with_row_number,
)
from kinlake.operators.timeline import (
    asof_join,
    with_running_aggregates,
    split_intervals,
)
from tests.support import (
    assert_same_rows,
    execute_and_get_plan,
    create_df,
    rows_of,
    utc,
)


def generate_time_series(seed, count):
    """Generate (key, timestamp, value) rows before and after the epoch, many on or next to an hour boundary."""
    rng = random.Random(seed)

    def random_timestamp():
        offset = timedelta(
            minutes=30 * rng.randint(-12, 12), microseconds=rng.choice([-1, 0, 0, 1])
        )
        return utc("1970-01-01") + offset

    return [
        (rng.choice("aaab"), random_timestamp(), rng.choice([None, *range(-5, 20)]))
        for _ in range(count)
    ]


@pytest.fixture
def without_broadcasts(spark):
    """Return a session that simulates large joins: auto-broadcast is off and the AQE skew threshold is 10 KB."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.mark.parametrize("ahead", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_running_aggregates_match_brute_force(spark, ahead, inclusive):
    rows = generate_time_series(1, 150)
    aggregates = {"total": (F.sum, col("value")), "highest": (F.max, col("value"))}
    df = create_df(spark, "key string, at timestamp, value bigint", rows)

    def expected_row(key, ts, value):
        values = [
            v
            for k, t, v in rows
            if k == key
            and v is not None
            and (inclusive if t == ts else (t > ts) == ahead)
        ]
        return (
            key,
            ts,
            value,
            sum(values) if values else None,
            max(values, default=None),
        )

    result_df = with_running_aggregates(
        df, ["key"], "at", aggregates, ahead=ahead, inclusive=inclusive
    )
    assert_same_rows(rows_of(result_df), [expected_row(*row) for row in rows])


@pytest.mark.parametrize("ahead", [False, True])
@pytest.mark.parametrize(
    "tolerance", [None, 30 * MICROS_PER_MINUTE, MICROS_PER_HOUR, 2 * MICROS_PER_HOUR]
)
def test_asof_join_matches_brute_force(spark, ahead, tolerance):
    left_rows = generate_time_series(2, 120)
    right_rows = list({row[:2]: row for row in generate_time_series(3, 14)}.values())

    def expected_row(key, ts, value):
        gaps = {
            (t - ts if ahead else ts - t) // timedelta(microseconds=1): (t, v)
            for k, t, v in right_rows
            if k == key
        }
        min_gap = min(
            (gap for gap in gaps if 0 <= gap <= (tolerance or MICROS_PER_DAY)),
            default=None,
        )
        return key, ts, value, *gaps.get(min_gap, (None, None))

    left_df = create_df(spark, "key string, at timestamp, value bigint", left_rows)
    right_df = create_df(
        spark, "key string, quoted_at timestamp, quote bigint", right_rows
    )
    for reduced in (False, True):
        options = {"ahead": ahead, "tolerance": tolerance, "reduced": reduced}
        result_df = asof_join(left_df, right_df, ["key"], "at", "quoted_at", **options)
        assert_same_rows(rows_of(result_df), [expected_row(*row) for row in left_rows])


def test_split_intervals_emits_no_empty_intervals(spark):
    noon = utc("2024-01-01 12:00")
    jan_2 = utc("2024-01-02")
    jan_3 = utc("2024-01-03")
    intervals_df = create_df(
        spark,
        "start timestamp, end timestamp",
        [(noon, jan_3), (noon, noon), (jan_2, noon)],
    )
    assert_same_rows(
        rows_of(split_intervals(intervals_df, "start", "end", MICROS_PER_DAY)),
        [(noon, jan_2), (jan_2, jan_3)],
    )


def test_first_and_last_per_key_are_independent_of_input_order(spark):
    rows = [("x", "a", 2), ("z", "a", 1), ("y", "a", 1), (None, "b", 5)]
    for input_rows in (rows, rows[::-1]):
        df = create_df(spark, "note string, key string, n int", input_rows)
        assert_same_rows(
            rows_of(first_per_key(df, ["key"], ["n"])), [("y", "a", 1), (None, "b", 5)]
        )
        last_with_count_df = last_per_key(
            df, ["key"], ["n"], F.count("*").alias("rows")
        )
        assert_same_rows(
            rows_of(last_with_count_df), [("x", "a", 2, 3), (None, "b", 5, 1)]
        )


def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for num_partitions in (1, 7):
        df = session.range(20_000, numPartitions=num_partitions).withColumn(
            "key", col("id") >= 15_000
        )
        numbered_rows = rows_of(
            with_row_number(df, ["key"], [desc("id")]).select("id", "place")
        )
        assert dict(numbered_rows) == {
            n: (20_000 if n >= 15_000 else 15_000) - n for n in range(20_000)
        }
    assert dict(rows_of(with_row_number(df.select("id"), [], ["id"]))) == {
        n: n + 1 for n in range(20_000)
    }


def test_exploded_positions_are_contiguous_across_blocks(spark):
    positions_df = explode_positions(
        create_df(spark, "n bigint", [(1,), (1000,), (2001,)]), col("n")
    )
    assert sorted(rows_of(positions_df)) == [
        (n, index + 1) for n in (1, 1000, 2001) for index in range(n)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_skewed_partition_when_plain_join_does_not(
    without_broadcasts, how
):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = without_broadcasts.range(30_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )
    max_df = df.groupBy("key").agg(F.max("value").alias("top")).filter(col("top") > 0)
    plain_join_df = df.join(max_df, "key", how)
    skew_join_df = skew_join(df, max_df, "key", how)
    assert "skew=true" not in execute_and_get_plan(plain_join_df)
    assert "skew=true" in execute_and_get_plan(skew_join_df)
    assert_same_rows(rows_of(skew_join_df), rows_of(plain_join_df))


def test_fan_out_join_distributes_hot_key_across_partitions(spark):
    left_df = spark.range(3000).select(
        when(col("id") < 2900, 0).otherwise(col("id") % 5).alias("key"), "id"
    )
    right_df = spark.range(40).select(
        (col("id") % 4).alias("key"), col("id").alias("partner")
    )
    joined_df = fan_out_join(left_df, right_df, "key", rows_per_part=20)
    assert_same_rows(rows_of(joined_df), rows_of(left_df.join(right_df, "key")))
    partition_sizes = [
        count for _, count in rows_of(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_batch_deduplication_removes_duplicates_and_keeps_distinct_rows(spark):
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 3 == 1, col("id").cast("string")
    )
    df = (
        spark.range(9000, numPartitions=2)
        .select(key, timestamp_micros(lit(-1)).alias("at"))
        .toDF("key", "at")
    )
    deduplicated_rows = rows_of(deduplicate_within_batches(df))
    assert set(deduplicated_rows) == set(rows_of(df))
    assert len(deduplicated_rows) == 3000 + 2 * 2


def test_broadcast_if_small_respects_row_limit(without_broadcasts):
    df = without_broadcasts.range(10)
    assert "Broadcast" in execute_and_get_plan(
        df.join(broadcast_if_small(df, BROADCAST_ROW_LIMIT), "id")
    )
    assert "Broadcast" not in execute_and_get_plan(
        df.join(broadcast_if_small(df, BROADCAST_ROW_LIMIT + 1), "id")
    )
