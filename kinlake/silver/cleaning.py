"""Cleaning functions, one per source table.

Each function accepts source or bronze rows and treats empty strings as null. Strings are never trimmed or
case-folded, and duplicates are kept unless stated otherwise. The event functions also support streaming input.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from kinlake import schemas
from kinlake.functions.numbers import is_finite
from kinlake.functions.text import has_visible_text, null_if_empty
from kinlake.functions.times import parse_timestamp_lenient
from kinlake.operators.ranking import first_per_key
from kinlake.operators.rows import empty_text_to_null, drop_incomplete_rows

# Notification states that count as delivered, and the event types that mark session boundaries.
DELIVERED_STATES = ("SEEN", "DELETED", "CLICKED")
SESSION_EVENT_TYPES = ("START", "END")

Cutoff = datetime | Column


def clean_users(
    users: DataFrame, cutoff: Cutoff, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the lowest id of each email, provided its creation time is readable and not after the cut-off.

    Emails are compared only among rows that agree in the ``within`` columns, such as the run date.
    """
    return _deduplicate_by_created_at(users, "email", cutoff, within)


def clean_groups(
    groups: DataFrame, cutoff: Cutoff, within: Sequence[str] = ()
) -> DataFrame:
    """Clean groups like :func:`clean_users`, deduplicating by name instead of email."""
    return _deduplicate_by_created_at(groups, "name", cutoff, within)


def clean_memberships(memberships: DataFrame) -> DataFrame:
    """Require both ids and cast them to strings."""
    ids = ("groups_id", "users_id")
    return drop_incomplete_rows(memberships, *ids).withColumns(
        {name: col(name).cast("string") for name in ids}
    )


def clean_activities(activities: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Require a title and a readable scheduled time that is not after the cut-off."""
    return empty_text_to_null(
        _drop_future(drop_incomplete_rows(activities, "title"), "scheduled_at", cutoff)
    )


def clean_read_marks(read_marks: DataFrame) -> DataFrame:
    """Require a user id and a status."""
    return drop_incomplete_rows(read_marks, "user_id", "status")


def clean_messages(messages: DataFrame) -> DataFrame:
    """Require group, user and message ids and non-blank content."""
    complete_df = drop_incomplete_rows(messages, "group_id", "user_id", "message_id")
    return complete_df.filter(has_visible_text(col("content")))


def clean_notifications(notifications: DataFrame) -> DataFrame:
    """Require ids and content, and keep the notifications that were seen, deleted or clicked."""
    complete_df = drop_incomplete_rows(
        notifications, "user_id", "notification_id", "content"
    )
    return complete_df.filter(col("state").isin(*DELIVERED_STATES))


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Require user and purchase ids, a product type and a finite amount. Negative amounts (refunds) are kept."""
    complete_df = drop_incomplete_rows(
        purchases, "user_id", "purchase_id", "product_type"
    )
    valid_df = complete_df.filter(is_finite(col("amount")))
    return valid_df.withColumn("currency", null_if_empty(col("currency")))


def clean_session_events(events: DataFrame) -> DataFrame:
    """Require user and session ids, and keep the START and END events."""
    complete_df = drop_incomplete_rows(events, "user_id", "session_id")
    return complete_df.filter(col("event_type").isin(*SESSION_EVENT_TYPES))


def clean(
    table: schemas.Table, df: DataFrame, cutoff: Cutoff, within: Sequence[str] = ()
) -> DataFrame:
    """Dispatch to the cleaning function for any of the nine lake tables."""
    cleaners = {
        schemas.USERS: lambda: clean_users(df, cutoff, within),
        schemas.GROUPS: lambda: clean_groups(df, cutoff, within),
        schemas.MEMBERSHIPS: lambda: clean_memberships(df),
        schemas.ACTIVITIES: lambda: clean_activities(df, cutoff),
        schemas.READ_MARKS: lambda: clean_read_marks(df),
        schemas.MESSAGES: lambda: clean_messages(df),
        schemas.NOTIFICATIONS: lambda: clean_notifications(df),
        schemas.PURCHASES: lambda: clean_purchases(df),
        schemas.SESSION_EVENTS: lambda: clean_session_events(df),
    }
    return cleaners[table]()


def _deduplicate_by_created_at(
    df: DataFrame, key: str, cutoff: Cutoff, within: Sequence[str]
) -> DataFrame:
    # Filter after deduplicating, so a later duplicate never replaces a first row with an invalid timestamp.
    deduplicated_df = first_per_key(
        drop_incomplete_rows(df, key), [*within, key], ["id"]
    )
    return empty_text_to_null(_drop_future(deduplicated_df, "created_at", cutoff))


def _drop_future(df: DataFrame, column: str, cutoff: Cutoff) -> DataFrame:
    """Keep rows at or before the cutoff. String timestamps are parsed, and unparseable rows are dropped."""
    if dict(df.dtypes)[column] == "string":
        df = df.withColumn(column, parse_timestamp_lenient(col(column)))
    return df.filter(col(column) <= cutoff)
