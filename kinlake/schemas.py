"""Declared schemas of the source, gold and warehouse tables.

Every reader selects exactly the declared columns. Passwords are deliberately not declared, so they are
never requested from a source store and cannot reach the lake.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

INTERVAL = "interval day to second"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and its columns with their Spark SQL types.

    ``time_column`` holds a row's date or timestamp, ``id_column`` identifies the entity that a row describes,
    and ``silver_types`` holds the target types of the columns that are cast during silver-layer cleaning.
    """

    name: str
    columns: Mapping[str, str]
    time_column: str | None = None
    id_column: str | None = None
    silver_types: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def columns_of(self, data_type: str) -> list[str]:
        """Return the names of the columns of type ``data_type``."""
        return [
            name
            for name, declared_type in self.columns.items()
            if declared_type == data_type
        ]

    def with_types(self, types: Mapping[str, str]) -> Table:
        """Return a copy of this table with the given column types overridden or added."""
        return replace(self, columns={**self.columns, **types})


USERS = Table(
    "app_users",
    {
        "id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "created_at": "string",
        "updated_at": "timestamp",
    },
    time_column="created_at",
    id_column="id",
    silver_types={"created_at": "timestamp"},
)
GROUPS = Table(
    "app_groups",
    {
        "id": "bigint",
        "name": "string",
        "description": "string",
        "created_at": "string",
        "updated_at": "timestamp",
    },
    time_column="created_at",
    id_column="id",
    silver_types={"created_at": "timestamp"},
)
MEMBERSHIPS = Table(
    "groups_users_user",
    {"groups_id": "bigint", "users_id": "bigint"},
    id_column="users_id",
    silver_types={"groups_id": "string", "users_id": "string"},
)
ACTIVITIES = Table(
    "activities",
    {
        "id": "bigint",
        "group_id": "bigint",
        "user_id": "bigint",
        "activity_type": "string",
        "title": "string",
        "description": "string",
        "location": "string",
        "scheduled_at": "string",
        "status": "string",
        "created_at": "timestamp",
    },
    time_column="created_at",
    id_column="id",
    silver_types={"scheduled_at": "timestamp"},
)
READ_MARKS = Table(
    "notification_states",
    {
        "id": "bigint",
        "user_id": "bigint",
        "notification_id": "bigint",
        "status": "string",
        "updated_at": "timestamp",
    },
    time_column="updated_at",
    id_column="id",
)

MESSAGES = Table(
    "group_messages",
    {
        "group_id": "string",
        "created_at": "timestamp",
        "message_id": "string",
        "user_id": "string",
        "content": "string",
    },
    time_column="created_at",
    id_column="message_id",
)
NOTIFICATIONS = Table(
    "user_notifications",
    {
        "user_id": "string",
        "notification_time": "timestamp",
        "notification_id": "string",
        "content": "string",
        "state": "string",
        "modified_at": "timestamp",
    },
    time_column="notification_time",
    id_column="notification_id",
)
PURCHASES = Table(
    "user_purchases",
    {
        "user_id": "string",
        "purchase_time": "timestamp",
        "purchase_id": "string",
        "product_type": "string",
        "amount": "double",
        "currency": "string",
    },
    time_column="purchase_time",
    id_column="purchase_id",
)
SESSION_EVENTS = Table(
    "user_session_events",
    {
        "user_id": "string",
        "event_time": "timestamp",
        "session_id": "string",
        "event_type": "string",
    },
    time_column="event_time",
    id_column="session_id",
)

RELATIONSHIPS = Table(
    "relationships",
    {
        "from_user_id": "bigint",
        "to_user_id": "bigint",
        "relationship_type": "string",
        "created_at": "timestamp",
    },
    time_column="created_at",
)
GRAPH_NODES = Table("graph_nodes", {"id": "bigint"}, id_column="id")

# No fixed schema: the columns depend on the nodes' properties.
NODE_PROPERTIES = Table("node_properties", {})

API_REQUESTS = Table(
    "api_requests",
    {
        "request_id": "bigint",
        "received_at": "timestamp",
        "method": "string",
        "path": "string",
        "body": "string",
    },
    time_column="received_at",
    id_column="request_id",
)
FILE_UPLOADS = Table(
    "file_uploads",
    {
        "upload_id": "bigint",
        "uploaded_at": "timestamp",
        "file_name": "string",
        "content": "binary",
    },
    time_column="uploaded_at",
    id_column="upload_id",
)

DATED_TABLES = (USERS, GROUPS, ACTIVITIES, READ_MARKS)
RELATIONAL_TABLES = (*DATED_TABLES, MEMBERSHIPS)
EVENT_TABLES = (SESSION_EVENTS, MESSAGES, NOTIFICATIONS, PURCHASES)
LAKE_TABLES = (*EVENT_TABLES, *RELATIONAL_TABLES)
SOURCE_TABLES = (*LAKE_TABLES, RELATIONSHIPS, API_REQUESTS, FILE_UPLOADS)

# Foreign keys to users and groups. Integer columns hold ids; string columns hold UUIDs.
USER_COLUMNS = (
    (MEMBERSHIPS, "users_id"),
    (RELATIONSHIPS, "from_user_id"),
    (RELATIONSHIPS, "to_user_id"),
    *((table, "user_id") for table in (ACTIVITIES, READ_MARKS, *EVENT_TABLES)),
)
GROUP_COLUMNS = (
    (MEMBERSHIPS, "groups_id"),
    (ACTIVITIES, "group_id"),
    (MESSAGES, "group_id"),
)

# Gold tables store durations as microseconds for compatibility with any Parquet reader.
USER_ACTIVITY = Table(
    "global_user_activity_per_day",
    {
        "user_id": "string",
        "date": "date",
        "total_nbr_connexion": "int",
        "total_spend_time": "bigint",
        "total_message_send_this_day": "int",
        "total_money_spend": "double",
    },
    time_column="date",
)
NOTIFICATION_IMPACT = Table(
    "global_notif_impact_per_day",
    {
        "user_id": "string",
        "content_notif": "string",
        "notif_date": "date",
        "is_success": "boolean",
        "time_spend_after_success": "bigint",
    },
    time_column="notif_date",
)

# The warehouse exposes the same durations to analysts as intervals.
WAREHOUSE_ACTIVITY = replace(
    USER_ACTIVITY.with_types({"total_spend_time": INTERVAL}),
    name="gold_user_activity_per_day",
)
WAREHOUSE_IMPACT = replace(
    NOTIFICATION_IMPACT.with_types({"time_spend_after_success": INTERVAL}),
    name="gold_notif_impact_per_day",
)
GOLD_TO_WAREHOUSE = {
    USER_ACTIVITY: WAREHOUSE_ACTIVITY,
    NOTIFICATION_IMPACT: WAREHOUSE_IMPACT,
}

# The user snapshot has no time_column and keeps created_at as the raw source string.
USER_SNAPSHOT = Table("users", USERS.columns, id_column="id")
