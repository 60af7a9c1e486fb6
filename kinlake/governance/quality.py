"""Data quality checks on the raw tables, both within each table and across stores."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from kinlake import schemas
from kinlake.functions.ids import uuid5_key
from kinlake.functions.numbers import sum_or_zero
from kinlake.functions.text import null_if_empty
from kinlake.operators.rows import drop_incomplete_rows, union_with_label, union_all
from kinlake.schemas import Table

ROW_COUNT_COLUMNS = {
    schemas.MESSAGES: "message_rows",
    schemas.NOTIFICATIONS: "notification_rows",
    schemas.PURCHASES: "purchase_rows",
    schemas.SESSION_EVENTS: "session_event_rows",
}


def build_event_quality_report(
    tables: Mapping[Table, DataFrame], cutoff: datetime
) -> DataFrame:
    """Count missing users, ids and timestamps, future timestamps, duplicates and conflicting ids per raw event table.

    An id conflicts if it appears in more than one distinct row. A session has many rows by design, so a session id
    conflicts only if its rows reference different users.
    """
    return union_with_label(
        {
            table.name: _compute_quality_metrics(table, df, cutoff)
            for table, df in tables.items()
        }
    )


def _compute_quality_metrics(
    table: Table, df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute the metrics in a single scan, aggregating by distinct row, then by record id, then over the table."""
    user_id = null_if_empty(col("user_id"))
    event_time = col(table.time_column)
    occurrences = col("count")
    record_id = null_if_empty(col(table.id_column))
    metrics = {
        "row_count": occurrences,
        "missing_user": when(user_id.isNull(), occurrences),
        "missing_id": when(record_id.isNull(), occurrences),
        "missing_time": when(event_time.isNull(), occurrences),
        "future_time": when(event_time > cutoff, occurrences),
        "repeated_rows": occurrences - 1,
    }
    has_conflict = (
        F.min(user_id) != F.max(user_id)
        if table is schemas.SESSION_EVENTS
        else count("*") > 1
    )
    metrics_per_id = (
        df.groupBy(*table.columns)
        .count()
        .groupBy(record_id.alias("record_id"))
        .agg(
            has_conflict.alias("conflicts"),
            *(F.sum(metric).alias(name) for name, metric in metrics.items()),
        )
    )
    return metrics_per_id.agg(
        *(sum_or_zero(name).alias(name) for name in metrics),
        count_if(col("conflicts") & isnotnull("record_id")).alias("conflicting_ids"),
    )


def find_broken_references(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each foreign key value that matches no user or group, with its row count.

    Integer columns must hold the id, and string columns the corresponding UUID.
    """
    references = (
        ("user", schemas.USERS, schemas.USER_COLUMNS),
        ("group", schemas.GROUPS, schemas.GROUP_COLUMNS),
    )
    orphan_dfs = []
    for entity, parent_table, columns in references:
        for data_type, key in (
            ("bigint", col("id")),
            ("string", uuid5_key(entity, "id")),
        ):
            foreign_keys = [
                (table, column)
                for table, column in columns
                if table.columns[column] == data_type
            ]
            orphan_dfs.append(
                _find_orphan_keys(
                    tables, foreign_keys, tables[parent_table].select(key.alias("key"))
                )
            )
    return union_all(orphan_dfs)


def _find_orphan_keys(
    tables: Mapping[Table, DataFrame],
    foreign_keys: Sequence[tuple[Table, str]],
    parent_keys: DataFrame,
) -> DataFrame:
    """Return the keys missing from ``parent_keys``, aggregating first so the join sees each key once per column."""
    key_values = union_all(
        drop_incomplete_rows(tables[table], column).select(
            lit(table.name).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).alias("key"),
        )
        for table, column in foreign_keys
    )
    key_counts = key_values.groupBy(*key_values.columns).agg(
        count("*").alias("row_count")
    )
    return key_counts.join(parent_keys, "key", "left_anti").select(
        "table_name",
        "column_name",
        col("key").cast("string").alias("missing_key"),
        "row_count",
    )


def build_cross_store_user_keys(
    users: DataFrame, tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Map each user id to its event store UUID and count the matching rows in each raw event table."""
    count_columns = [ROW_COUNT_COLUMNS[table] for table in tables]
    user_refs = union_all(
        df.select(
            col("user_id").alias("user_uuid"), lit(True).alias(ROW_COUNT_COLUMNS[table])
        )
        for table, df in tables.items()
    )
    counts = user_refs.groupBy("user_uuid").agg(
        *(count(column).alias(column) for column in count_columns)
    )
    keys = users.select("id", uuid5_key("user", "id").alias("user_uuid"))
    return (
        keys.join(counts, "user_uuid", "left")
        .select("id", "user_uuid", *count_columns)
        .fillna(0, count_columns)
    )
