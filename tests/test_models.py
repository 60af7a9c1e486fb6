"""Test the models for held-out accuracy, data leakage and degenerate input handling. Fraud cases are synthetic."""

import random
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from kinlake import schemas
from kinlake.defaults import PREDICTION_START
from kinlake.models import queries
from kinlake.models.churn import predict_churn
from kinlake.models.clicks import predict_clicks
from kinlake.models.recommendations import rank_top_groups, recommend_groups
from kinlake.models.segments import segment_users
from kinlake.models.similar_groups import find_similar_groups
from kinlake.views import Views
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    execute_and_get_plan,
    create_df,
    rows_of,
    run_duckdb_query,
    event_store_uuid,
    capture_intermediate_plans,
    utc,
    write_tables,
)

MEMBERSHIP_SCHEMA = "user_id bigint, group_id bigint"


def area_under_roc(rows):
    """Compute ROC AUC from rows whose last two fields are the label and the score."""
    positive, negative = (
        np.array([row[-1] for row in rows if row[-2] is label])
        for label in (True, False)
    )
    return (np.sign(positive[:, None] - negative[None, :]).mean() + 1) / 2


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def assert_complete_recommendations(result, groups_by_user, top_k):
    all_groups = set().union(*groups_by_user.values())
    for user, user_groups in groups_by_user.items():
        ranked = sorted(row[1:] for row in result if row[0] == user)
        assert [rank for rank, _, _ in ranked] == list(
            range(1, min(top_k, len(all_groups - user_groups)) + 1)
        )
        assert len(
            {group for _, group, _ in ranked} & (all_groups - user_groups)
        ) == len(ranked)
        assert all(higher[2] >= lower[2] for higher, lower in pairwise(ranked))
    assert len(result) == sum(
        min(top_k, len(all_groups - user_groups))
        for user_groups in groups_by_user.values()
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("model", "subjects"),
    [
        (queries.notification_click_model, "notifications_to_score"),
        (queries.user_churn_model, "users_to_score"),
    ],
)
def test_models_return_valid_probability_for_every_scoring_row(
    spark, request, model, subjects, tables
):
    data_dir = request.getfixturevalue(tables)
    result = rows_of(model(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in result], run_sql_definition(data_dir, subjects)
    )
    assert all(0 <= row[-1] <= 1 for row in result)


def test_click_model_is_accurate_without_label_leakage(spark, sample_dir):
    result = rows_of(queries.notification_click_model(spark, sample_dir))
    assert_same_rows(
        [row[:-1] for row in result],
        run_sql_definition(sample_dir, "notifications_to_score"),
    )
    assert area_under_roc(result) >= 0.62
    assert (
        abs(np.mean([probability - clicked for *_, clicked, probability in result]))
        <= 0.08
    )

    is_held_out = col("notification_time") >= PREDICTION_START
    masked_df = (
        Views(spark, sample_dir)
        .raw(schemas.NOTIFICATIONS)
        .withColumn("state", when(~is_held_out, col("state")))
    )
    rescored = rows_of(predict_clicks(masked_df, PREDICTION_START).drop("clicked"))
    assert_same_rows(rescored, [(*row[:3], row[4]) for row in result])


def test_churn_model_is_accurate_without_future_event_leakage(spark, sample_dir):
    result = rows_of(queries.user_churn_model(spark, sample_dir))
    assert_same_rows(
        [row[:-1] for row in result], run_sql_definition(sample_dir, "users_to_score")
    )
    assert area_under_roc(result) >= 0.75

    history_df = (
        Views(spark, sample_dir)
        .silver(schemas.SESSION_EVENTS)
        .filter(col("event_time") < PREDICTION_START)
    )
    rescored = rows_of(predict_churn(history_df, PREDICTION_START).drop("churned"))
    assert_same_rows(rescored, [(user, probability) for user, _, probability in result])


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    result = rows_of(queries.user_segments(spark, sample_dir))
    totals = run_sql_definition(sample_dir, "activity_per_user")
    expected = [
        (user, days, sessions, messages, cents / 100)
        for user, days, _, sessions, messages, cents in totals
    ]
    assert_same_rows([row[:-1] for row in result], expected)

    features = np.log1p(np.maximum([row[1:5] for row in result], 0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[-1] for row in result])
    assert set(segments) == set(range(5))
    within_cluster_sse = sum(
        features[segments == n].var(axis=0).sum() * (segments == n).sum()
        for n in range(5)
    )
    assert within_cluster_sse <= 0.35 * (features**2).sum()


@pytest.mark.parametrize("spends", [[], [1.0], [-5.0, 0.0, 9.0, 9.0]])
def test_fewer_distinct_users_than_segments(spark, spends):
    rows = [
        (str(user), PREDICTION_START.date(), 1, 0, 0, spend)
        for user, spend in enumerate(spends)
    ]
    result = rows_of(segment_users(create_df(spark, schemas.USER_ACTIVITY, rows)))
    assert len(result) == len(spends)
    segments_by_spend = group_by_key(
        (max(spend, 0), segment) for *_, spend, segment in result
    )
    assert all(
        len(segments) == 1 and segments <= set(range(5))
        for segments in segments_by_spend.values()
    )


def test_recommendations_beat_popularity_baseline_on_held_out_groups(spark, sample_dir):
    memberships_sql = "SELECT users_id, groups_id FROM groups_users_user WHERE users_id + groups_id IS NOT NULL"
    groups_by_user = group_by_key(run_duckdb_query(sample_dir, memberships_sql)[1])
    held_out = {
        user: max(groups) for user, groups in groups_by_user.items() if len(groups) >= 3
    }
    training = {
        user: groups - {held_out.get(user)} for user, groups in groups_by_user.items()
    }
    sizes = Counter(group for groups in training.values() for group in groups)
    popular = sorted(sizes, key=lambda group: (-sizes[group], group))

    result = rows_of(queries.group_recommendations(spark, sample_dir))
    assert_complete_recommendations(result, training, 10)
    hits = sum(held_out.get(user) == group for user, _, group, _ in result)
    baseline = sum(
        group in [g for g in popular if g not in training[user]][:10]
        for user, group in held_out.items()
    )
    assert hits > max(baseline, 0.4 * len(held_out))


def test_recommends_all_remaining_groups_when_fewer_than_requested(spark):
    members = (
        [(1, group) for group in range(3, 100)]
        + [(2, group) for group in range(100)]
        + [(3, 50), (4, 0)]
    )
    result = rows_of(
        recommend_groups(create_df(spark, MEMBERSHIP_SCHEMA, members), count=5)
    )
    assert_complete_recommendations(result, group_by_key(members), 5)


def test_recommendations_do_not_broadcast_users_or_communities(
    spark, tmp_path, monkeypatch
):
    clusters = [range(start, start + 4) for start in (0, 10)]
    memberships = [
        (group, user) for cluster in clusters for group in cluster for user in cluster
    ]
    plans = capture_intermediate_plans(monkeypatch)
    result = queries.group_recommendations(
        spark, write_tables(tmp_path, {schemas.MEMBERSHIPS: memberships})
    )
    plans.append(execute_and_get_plan(result))
    joins = re.findall(r"(\w+Join)\S* \[(user_id|src|dst|label)#", "".join(plans))
    assert set(joins) == {
        ("SortMergeJoin", key) for key in ("user_id", "src", "dst", "label")
    }
    assert_complete_recommendations(
        rows_of(result),
        {user: set(cluster[:-1]) for cluster in clusters for user in cluster},
        10,
    )


def test_rank_top_groups_matches_brute_force_ranking(spark):
    rng = random.Random(3)
    members = {
        (rng.randrange(40), int(rng.paretovariate(0.4)) % 90) for _ in range(700)
    }
    groups_by_user = group_by_key(members)
    sizes = Counter(group for _, group in members)
    assignments = [
        (group, group % k, level)
        for group in sizes
        for level, k in enumerate((12, 3, 1))
    ]

    def score(user, group):
        clusters = (
            {other for other in sizes if other % k == group % k} for k in (12, 3, 1)
        )
        user_groups = groups_by_user[user]
        return max(
            len(user_groups & cluster)
            / len(user_groups)
            * (sizes[group] / sum(map(sizes.get, cluster)))
            for cluster in clusters
        )

    expected = []
    for user in groups_by_user:
        ranked = sorted(
            sizes.keys() - groups_by_user[user],
            key=lambda group: (-score(user, group), -sizes[group], group),
        )
        expected += [
            (user, rank, group, score(user, group))
            for rank, group in enumerate(ranked[:4], start=1)
        ]
    clusters_df = create_df(
        spark, "group_id bigint, label bigint, level int", assignments
    )
    assert_same_rows(
        rows_of(
            rank_top_groups(
                create_df(spark, MEMBERSHIP_SCHEMA, members), clusters_df, 4
            )
        ),
        expected,
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_find_similar_groups_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(5)
    groups = {
        group: {0, *rng.sample(range(14), rng.randint(0, 6))} for group in range(120)
    }
    groups |= {
        200: set(range(3000)),
        201: set(range(1000, 4000)),
        202: set(range(3000)),
        203: set(range(1500)),
    }
    overlaps = [
        (a, b, groups[a] & groups[b], groups[a] | groups[b])
        for a, b in combinations(groups, 2)
    ]
    expected = [
        (a, b, len(intersection), len(intersection) / len(union))
        for a, b, intersection, union in overlaps
    ]
    members_df = create_df(
        spark,
        MEMBERSHIP_SCHEMA,
        [(user, group) for group, users in groups.items() for user in users],
    )
    assert_same_rows(
        rows_of(find_similar_groups(members_df, threshold)),
        [row for row in expected if row[3] >= threshold],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_every_purchase_has_fraud_score_and_expected_features(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    columns = [
        "user_id",
        "purchase_id",
        "recent_purchases",
        "in_session",
        "friends",
        "blocked_by",
    ]
    result = rows_of(
        queries.purchase_fraud_scores(spark, data_dir).select(*columns, "fraud_score")
    )
    assert_same_rows(
        [row[:-1] for row in result], run_sql_definition(data_dir, "fraud_evidence")
    )
    assert all(0 < row[-1] < 1 for row in result)


def test_injected_fraud_scores_higher_than_normal_purchases(spark, tmp_path):
    rng = random.Random(3)
    start = utc("2024-01-01 12:00")
    purchases, events = [], []
    for number in range(20):
        user = event_store_uuid("user", number)
        for day in range(10):
            ts = start + timedelta(days=day)
            record_id = f"{number}-{day}"
            purchases.append(
                (user, ts, record_id, "coins", float(rng.randint(5, 30)), "EUR")
            )
            events += [
                (user, ts, record_id, "START"),
                (user, ts + timedelta(minutes=5), record_id, "END"),
            ]
    fraud_ts = utc("2024-01-20 03:00")
    purchases.append(
        (event_store_uuid("user", 1), fraud_ts, "huge", "coins", 2500.0, "EUR")
    )
    purchases += [
        ("stranger", fraud_ts + timedelta(minutes=n), f"probe-{n}", "coins", 1.0, "EUR")
        for n in range(6)
    ]
    friends = [(number, (number + 1) % 20, "FRIEND", None) for number in range(20)]
    tables = {
        schemas.PURCHASES: purchases,
        schemas.SESSION_EVENTS: events,
        schemas.RELATIONSHIPS: friends,
    }

    scored_df = queries.purchase_fraud_scores(spark, write_tables(tmp_path, tables))
    flagged = dict(
        rows_of(scored_df.filter("fraud_score > 0.6").select("purchase_id", "reasons"))
    )
    probe_reasons = dict.fromkeys(
        ["probe-3", "probe-4", "probe-5"],
        ("rapid_purchases", "outside_session", "no_friends"),
    )
    assert flagged == {"huge": ("unusual_amount", "outside_session"), **probe_reasons}
