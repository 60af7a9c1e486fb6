"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest

from kinlake.catalog import get_all_queries
from kinlake.defaults import RUN_DATE
from kinlake.schemas import READ_MARKS, USERS
from kinlake.sources.stores import ParquetStore

# Maximum number of shuffles allowed in each query plan when no table is small enough to broadcast.
SHUFFLE_BUDGETS = {
    "clean_group_messages": 0,
    "clean_users": 1,
    "reconstruct_sessions": 1,
    "preview_user_activity": 2,
    "top_spenders": 3,
    "notif_impact_successful_only": 7,
    "daily_time_online": 3,
    "notification_snapshot_changes": 1,
    "purchase_bursts": 3,
    "rolling_active_users": 4,
    "lookup_messages": 4,
    "notification_success_rate": 5,
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain_query(query):
        (
            get_all_queries()[query](session, sample_dir)
            if isinstance(query, str)
            else query
        ).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def pushed_filters(plan):
    return re.findall(r"PushedFilters: (.*)", plan)


@pytest.mark.parametrize(("name", "budget"), SHUFFLE_BUDGETS.items())
def test_query_avoids_unscalable_operators_and_meets_shuffle_budget(
    plan_of, name, budget
):
    plan = plan_of(name)
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= budget


@pytest.mark.parametrize(
    "name", ["top_spenders", "session_messages_and_spend", "peak_concurrent_sessions"]
)
def test_query_plan_has_no_joins(plan_of, name):
    assert "Join" not in plan_of(name)


def test_date_filter_is_pushed_down_and_password_column_is_pruned(
    spark, sample_dir, plan_of
):
    store = ParquetStore(spark, sample_dir)
    users_plan, read_marks_plan = (
        plan_of(store.read_days(table, RUN_DATE, RUN_DATE))
        for table in (USERS, READ_MARKS)
    )
    assert f"StringStartsWith(created_at,{RUN_DATE})" in pushed_filters(users_plan)[0]
    assert "GreaterThanOrEqual(updated_at" in pushed_filters(read_marks_plan)[0]
    assert "password" not in users_plan


def test_report_start_date_is_pushed_down_to_every_scan(plan_of):
    filters = pushed_filters(plan_of("activity_since"))
    assert len(filters) == 3 and all(
        "GreaterThanOrEqual" in predicates for predicates in filters
    )


def test_request_body_is_parsed_once(plan_of):
    assert plan_of("lookup_messages").count("from_json") == 1


def test_lookback_filter_is_pushed_down_to_notification_scan(plan_of):
    filters = pushed_filters(plan_of("avg_time_after_notification"))
    assert any(
        "GreaterThanOrEqual(notification_time" in predicates for predicates in filters
    )


def test_conversation_semi_join_precedes_message_aggregation(plan_of):
    plan = plan_of("lookup_messages")
    assert plan.index("Join type: LeftSemi") < plan.index("partial_max")
