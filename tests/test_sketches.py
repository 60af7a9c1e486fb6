"""Tests that sketch estimates stay within their error bounds, on inputs large enough to make them approximate."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    length,
    lit,
    timestamp_seconds,
    when,
    xxhash64,
)

from kinlake.analytics import queries, sketches
from tests.support import run_sql_definition, rows_of, run_duckdb_query

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "empty_dir"]
)


def close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_percentiles(result, sessions):
    durations_by_day = defaultdict(list)
    for duration, day in sorted(sessions):
        if duration >= 0:
            durations_by_day[day].append(duration)
    assert {row[0]: row[1] for row in result} == {
        day: len(values) for day, values in durations_by_day.items()
    }
    for day, count, *estimates in result:
        for quantile, estimate in zip(
            sketches.PERCENTILES.values(), estimates, strict=True
        ):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in durations_by_day[day][max(min_rank, 1) - 1 : max_rank]


def assert_hot_keys(result, exact_counts):
    total = exact_counts.total()
    assert {key for key, count in exact_counts.items() if count >= 0.005 * total} <= {
        key for key, _, _ in result
    }
    for key, estimate, table_row_count in result:
        assert table_row_count == total
        assert exact_counts[key] >= 0.0025 * total >= abs(estimate - exact_counts[key])


@parametrize_datasets
def test_approx_active_users_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = {
        day: (dau, mau)
        for day, dau, _, mau, _ in run_sql_definition(data_dir, "rolling_active_users")
    }
    result = rows_of(queries.approx_active_users(spark, data_dir))
    assert {row[0]: row[1] for row in result} == Counter(
        row[-1] for row in run_sql_definition(data_dir, "dated_events")
    )
    assert all(
        close(dau, exact[day][0]) and close(mau, exact[day][1])
        for day, _, dau, mau in result
    )


def test_daily_sketches_have_bounded_size_and_merge_over_date_ranges(spark):
    day = floor(col("id") / 100_000)
    events_df = spark.range(500_000).select(
        (col("id") - day * 50_000).cast("string").alias("user_id"),
        timestamp_seconds(day * 86_400).alias("event_time"),
    )
    daily_df = sketches.daily_user_sketches(events_df)
    assert daily_df.agg(F.max(length("users"))).first()[0] < 17_000
    assert close(
        sketches.estimate_active_users_between(
            daily_df, date(1970, 1, 2), date(1970, 1, 4)
        )
        .first()
        .users,
        200_000,
    )
    assert (
        sketches.estimate_active_users_between(
            daily_df, date(1980, 1, 1), date(1980, 1, 1)
        )
        .first()
        .users
        == 0
    )


@parametrize_datasets
def test_approx_session_percentiles_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sessions = [
        row[-2:] for row in run_sql_definition(data_dir, "reconstruct_sessions")
    ]
    assert_percentiles(
        rows_of(queries.approx_session_percentiles(spark, data_dir)), sessions
    )


def test_approx_session_percentiles_on_high_volume_day(spark):
    day = lit(date(2024, 1, 1)).alias("session_date")
    sessions_df = spark.range(200_000, numPartitions=16).select(
        xxhash64("id").alias("duration"), day
    )
    assert_percentiles(
        rows_of(sketches.approx_session_percentiles(sessions_df)), rows_of(sessions_df)
    )


@parametrize_datasets
def test_approx_hot_keys_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = rows_of(queries.approx_hot_keys(spark, data_dir))
    for table, key in sketches.PARTITION_KEYS.items():
        _, counts = run_duckdb_query(
            data_dir,
            f"SELECT {key}, count(*) FROM {table.name} WHERE {key} <> '' GROUP BY ALL",
        )
        assert_hot_keys(
            [row[1:] for row in result if row[0] == table.name], Counter(dict(counts))
        )


def test_finds_hot_keys_at_threshold_in_high_cardinality_column(spark):
    row_id = col("id")
    key = (
        when(row_id < 1000, "early")
        .when(row_id % 199 == 0, "steady")
        .when(row_id % 401 == 0, "lukewarm")
    )
    df = spark.range(200_000, numPartitions=4).select(
        key.otherwise(row_id.cast("string")).alias("key")
    )
    result = rows_of(sketches.find_hot_keys(df, "key"))
    assert {row[0] for row in result} == {"early", "steady"}
    assert_hot_keys(result, Counter(key for (key,) in rows_of(df)))
