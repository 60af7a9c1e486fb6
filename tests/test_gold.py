"""Test the gold tables against hand-computed results for one day. Message and notification texts are synthetic."""

from datetime import date

import pytest

from kinlake import schemas
from kinlake.analytics import queries as analytics
from kinlake.defaults import CUTOFF
from kinlake.functions.times import MICROS_PER_MINUTE
from kinlake.silver.cleaning import clean
from kinlake.views import Views
from tests.support import assert_same_rows, rows_of, event_store_uuid, utc, write_tables

U1, U2, U3, U4 = (event_store_uuid("user", number) for number in range(1, 5))
DAY, NEXT_DAY = date(2024, 1, 2), date(2024, 1, 3)


def at(time, day=DAY):
    return utc(f"{day} {time}")


@pytest.fixture(scope="module")
def views(spark, tmp_path_factory):
    session_events = [
        (U1, at("08:00"), "1", "START"),
        (U1, at("08:30"), "1", "END"),
        (U1, at("12:00"), "2", "START"),
        (U1, at("12:10"), "2", "END"),
        (U1, at("23:50"), "3", "START"),
        (U1, at("00:20", NEXT_DAY), "3", "END"),
        (U2, at("09:00"), "4", "START"),
        (U2, at("09:30"), "4", "PING"),
    ]
    messages = [(U1, "08:05", "hi"), (U1, "08:06", "  "), (U3, "10:00", "yo")]
    purchases = [
        (U1, "08:10", 20.0),
        (U1, "12:05", -5.0),
        (U4, "15:00", 7.5),
        (U2, "09:10", None),
    ]
    notifications = [
        (U1, "07:00", "promo", "CLICKED"),
        (U1, "12:00", "promo", "CLICKED"),
        (U1, "11:00", "news", "SEEN"),
        (U1, "13:00", "tip", "DELETED"),
        (U2, "08:00", "promo", "SEEN"),
        (U2, "08:30", "news", "SENT"),
    ]
    tables = {
        schemas.SESSION_EVENTS: session_events,
        schemas.MESSAGES: [
            ("group", at(time), time, user, text) for user, time, text in messages
        ],
        schemas.PURCHASES: [
            (user, at(time), time, "coins", amount, "EUR")
            for user, time, amount in purchases
        ],
        schemas.NOTIFICATIONS: [
            (
                user,
                at(time),
                event_store_uuid("notification", number),
                text,
                state,
                None,
            )
            for number, (user, time, text, state) in enumerate(notifications, start=1)
        ],
        schemas.READ_MARKS: [
            (1, 1, 3, "READ", at("11:30")),
            (2, 1, 3, "read", at("11:31")),
            (3, 1, 3, "unread", at("11:32")),
            (4, 2, 5, "unread", at("09:00")),
            (5, 2, None, "read", at("09:00")),
            (6, 2, 4, "read", at("14:00")),
        ],
    }
    return Views(spark, write_tables(tmp_path_factory.mktemp("day"), tables))


def test_user_activity(views):
    expected = [
        (U1, DAY, 3, 950 * MICROS_PER_MINUTE, 1, 15.0),
        (U1, NEXT_DAY, 1, 0, 0, 0.0),
        (U2, DAY, 1, 0, 0, 0.0),
        (U3, DAY, 0, 0, 1, 0.0),
        (U4, DAY, 0, 0, 0, 7.5),
    ]
    assert_same_rows(rows_of(views.activity()), expected)
    assert dict(views.activity().dtypes) == schemas.USER_ACTIVITY.columns


@pytest.mark.parametrize(
    ("only_successful", "after_failure"), [(False, 30 * MICROS_PER_MINUTE), (True, 0)]
)
def test_notification_impact(views, only_successful, after_failure):
    expected = [
        (U1, "promo", DAY, True, (70 + 40) * MICROS_PER_MINUTE),
        (U1, "news", DAY, True, 40 * MICROS_PER_MINUTE),
        (U1, "tip", DAY, False, after_failure),
        (U2, "promo", DAY, False, 0),
    ]
    assert_same_rows(rows_of(views.impact(only_successful)), expected)
    assert (
        dict(views.impact(only_successful).dtypes)
        == schemas.NOTIFICATION_IMPACT.columns
    )


@pytest.mark.parametrize("table", schemas.LAKE_TABLES, ids=lambda table: table.name)
def test_cleaning_is_idempotent(spark, awkward_dir, table):
    silver_df = Views(spark, awkward_dir).silver(table)
    assert_same_rows(rows_of(clean(table, silver_df, CUTOFF)), rows_of(silver_df))


def test_activity_since_sorts_by_message_count_descending(spark, awkward_dir):
    counts = [
        row.total_message_send_this_day
        for row in analytics.activity_since(spark, awkward_dir).collect()
    ]
    assert len(set(counts)) > 1
    assert counts == sorted(counts, reverse=True)
