"""Data skew tests with hot keys too large for a quadratic join to finish. Expected results have a closed form."""

from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, explode, lit, sequence, timestamp_seconds

from kinlake.analytics.sessions import (
    peak_concurrent_sessions,
    session_messages_and_spend,
)
from kinlake.functions.times import MICROS_PER_SECOND, utc_date
from kinlake.gold.impact import sum_session_duration_after_sends
from kinlake.graph import cores
from kinlake.graph.suggestions import suggest_friends
from kinlake.graph.triangles import count_triangles_per_user
from kinlake.models.recommendations import recommend_groups
from kinlake.models.similar_groups import find_similar_groups
from tests.support import count_calls, create_df, rows_of

ROW_COUNT = 40_000


@pytest.fixture
def numbers(spark):
    return spark.range(1, ROW_COUNT + 1, numPartitions=4)


@pytest.fixture
def ticks(numbers):
    """Return one event per second, all with the same user ID."""
    return numbers.select(
        "id", lit("shared").alias("user_id"), timestamp_seconds("id").alias("at")
    )


@pytest.fixture
def sessions(ticks):
    """Return sessions that start one second apart and are all still open when the last one starts."""
    return ticks.select(
        col("id").cast("string").alias("session_id"),
        "user_id",
        col("at").alias("session_start"),
        timestamp_seconds(col("id") + ROW_COUNT).alias("session_end"),
        lit(ROW_COUNT * MICROS_PER_SECOND).alias("duration"),
        utc_date("at").alias("session_date"),
    )


def test_notification_impact_sums_all_subsequent_sessions(ticks, sessions):
    sends_df = ticks.withColumns(
        {
            "content_notif": lit("hello"),
            "notif_date": utc_date("at"),
            "is_success": lit(True),
            "sent": lit(1),
        }
    )
    impact_df = sum_session_duration_after_sends(
        sends_df, sessions.withColumn("duration", lit(7))
    )
    assert rows_of(impact_df.select("time_spend_after_success")) == [
        (7 * ROW_COUNT * (ROW_COUNT + 1) // 2,)
    ]


def test_overlapping_sessions_include_all_subsequent_messages_and_purchases(
    ticks, sessions
):
    messages_df = ticks.withColumnRenamed("at", "created_at")
    purchases_df = ticks.withColumnRenamed("at", "purchase_time").withColumn(
        "amount", lit(0.01)
    )
    result = session_messages_and_spend(sessions, messages_df, purchases_df)
    event_counts = {
        str(number): ROW_COUNT + 1 - number for number in range(1, ROW_COUNT + 1)
    }
    assert set(rows_of(result)) == {
        (session_id, "shared", n, n, n / 100) for session_id, n in event_counts.items()
    }


def test_peak_concurrency_counts_all_overlapping_sessions(sessions):
    assert rows_of(peak_concurrent_sessions(sessions).select("peak_sessions")) == [
        (ROW_COUNT,)
    ]


def test_friend_suggestions_on_star_graph_pick_lowest_leaf_ids(numbers):
    star_df = numbers.select(lit(0).cast("bigint").alias("src"), col("id").alias("dst"))
    suggestion_counts_df = (
        suggest_friends(star_df, star_df.limit(0), count=2)
        .groupBy("suggested_id")
        .count()
    )
    assert dict(rows_of(suggestion_counts_df)) == {
        1: ROW_COUNT - 1,
        2: ROW_COUNT - 1,
        3: 2,
    }


def test_triangle_counts_on_wheel_graph(numbers):
    wheel_df = numbers.select(
        col("id").alias("src"),
        explode(array(lit(0), col("id") % ROW_COUNT + 1)).alias("dst"),
    )
    assert dict(
        rows_of(count_triangles_per_user(wheel_df).groupBy("triangles").count())
    ) == {ROW_COUNT: 1, 2: ROW_COUNT}


def test_groups_sharing_only_one_hot_user_are_not_similar(numbers):
    members_df = numbers.select(
        explode(array(lit(0), col("id"))).alias("user_id"), col("id").alias("group_id")
    )
    assert rows_of(find_similar_groups(members_df)) == []


def test_overlapping_two_member_groups_are_similar_only_to_superset(spark):
    pairs_df = spark.range(1, 700).select(
        "id", explode(sequence(lit(0), col("id") - 1)).alias("other")
    )
    group_id = (col("id") * 1000 + col("other")).alias("group_id")
    members_df = pairs_df.select(
        explode(array("id", "other")).alias("user_id"), group_id
    )
    superset_df = spark.range(3).select("id", lit(-1))
    similar_pairs = rows_of(find_similar_groups(members_df.union(superset_df)))
    assert sorted(similar_pairs) == [
        (-1, group, 2, 2 / 3) for group in (1000, 2000, 2001)
    ]


def test_recommends_remaining_groups_to_user_with_many_memberships(spark, numbers):
    other_members_df = create_df(
        spark, "user_id bigint, group_id bigint", [(1, 0), (2, 0), (2, -1)]
    )
    result = recommend_groups(
        other_members_df.union(numbers.select(lit(0), "id")), count=3
    )
    assert sorted(rows_of(result.filter("user_id < 2").drop("score"))) == [
        (0, 1, 0),
        (0, 2, -1),
        (1, 1, -1),
        (1, 2, 1),
        (1, 3, 2),
    ]


def test_friend_suggestions_with_many_hubs_sharing_two_supernodes(numbers):
    """Every user is connected to both supernodes; the first 4,000 are also paired up, which makes them hubs."""
    supernode_edges_df = numbers.select(
        explode(lit([-2, -1])).alias("src"), col("id").alias("dst")
    )
    edges_df = (
        numbers.filter("id <= 4000 AND id % 2 = 1")
        .selectExpr("id AS src", "id + 1 AS dst")
        .union(supernode_edges_df)
    )
    suggestions_df = suggest_friends(edges_df, edges_df.limit(0), count=1, hub_ties=2)
    assert set(
        rows_of(suggestions_df.groupBy("suggested_id", "mutual_friends").count())
    ) == {
        (-2, ROW_COUNT, 1),
        (-1, ROW_COUNT, 1),
        (1, 2, ROW_COUNT - 2),
        (3, 2, 2),
    }


def test_k_core_prunes_long_triangle_strip_in_few_iterations(spark, monkeypatch):
    prune_calls = count_calls(monkeypatch, cores, "without_nodes")
    clique = list(combinations(range(5), 2))
    triangle_strip = [(node, node + step) for node in range(4, 2004) for step in (1, 2)]
    components_df = cores.find_k_core_components(
        create_df(spark, "src bigint, dst bigint", clique + triangle_strip)
    )
    assert sorted(rows_of(components_df)) == [(node, 0, 5, 4) for node in range(5)]
    assert len(prune_calls) <= 8
