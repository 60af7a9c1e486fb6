"""Bulk inserts with generated ids. New rows are appended; existing rows are never rewritten."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    sort_array,
    when,
)

from kinlake.operators.joins import skew_join
from kinlake.operators.ranking import first_per_key, with_row_number
from kinlake.records.upserts import WRITE_ORDER
from kinlake.records.validation import (
    NEW_GROUP,
    SIGN_UP,
    filter_valid_records,
    validate_and_store,
)
from kinlake.runtime import materialize
from kinlake.sources.folders import write_and_read
from kinlake.sources.versioned import VersionedTable


def insert_users(
    requests: DataFrame,
    users: VersionedTable,
    log_folder: str,
    version: int | None = None,
) -> DataFrame:
    """Insert valid sign-ups with an unregistered email, and return each request's ``outcome`` and new ``id``.

    Sign-ups are deduplicated by email, keeping the earliest, so replaying the same requests inserts no rows.
    Outcomes are written to the new ``log_folder``, partitioned into ``inserted``, ``duplicate`` and ``invalid``.
    Replaying a batch with an explicit ``version`` also returns the same outcomes.
    """
    sign_ups = validate_and_store(requests, SIGN_UP, f"{log_folder}/requests")
    existing = users.read_unmerged(before=version)
    deduplicated = first_per_key(filter_valid_records(sign_ups), ["email"], WRITE_ORDER)
    new_sign_ups = materialize(
        deduplicated.join(existing.select("email").distinct(), "email", "left_anti")
    )
    new_users = _with_new_ids(new_sign_ups, existing)

    outcome = (
        when(~col("is_valid"), "invalid")
        .when(isnull("id"), "duplicate")
        .otherwise("inserted")
    )
    outcomes = sign_ups.join(
        new_users.select("request_id", "id"), "request_id", "left"
    ).select("request_id", outcome.alias("outcome"), "email", "id")
    logged_outcomes = write_and_read(
        outcomes, f"{log_folder}/outcomes", partition_by="outcome"
    )
    users.append(_with_audit_timestamps(new_users), version)
    return logged_outcomes


def insert_groups(
    requests: DataFrame,
    groups: VersionedTable,
    memberships: VersionedTable,
    users: DataFrame,
    log_folder: str,
    version: int,
) -> DataFrame:
    """Insert a group for each request with a name, add memberships for existing users, and return the new groups.

    Group names are not unique, so there is no natural key for detecting a replayed request. The batch is
    therefore written as the given ``version`` of both tables: a retry, e.g. after a failure between the two
    writes, stores the same groups with the same ids.
    """
    valid_requests = filter_valid_records(
        validate_and_store(requests, NEW_GROUP, f"{log_folder}/requests")
    )
    new_groups = _with_new_ids(valid_requests, groups.read_unmerged(before=version))
    requested_memberships = new_groups.select(
        col("id").alias("groups_id"), explode("member_ids").alias("users_id")
    )
    valid_memberships = skew_join(
        requested_memberships,
        users.select(col("id").alias("users_id")),
        "users_id",
        "left_semi",
    )

    groups.append(_with_audit_timestamps(new_groups), version)
    new_memberships = memberships.append(valid_memberships, version)

    # A group's new members come from a single request body, so the collected list fits in one row.
    members = new_memberships.groupBy(col("groups_id").alias("id")).agg(
        collect_list("users_id").alias("linked")
    )
    member_ids = coalesce(sort_array("linked"), array()).alias("member_ids")
    return new_groups.join(members, "id", "left").select(
        "request_id", "id", "name", "description", member_ids
    )


def _with_new_ids(writes: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign consecutive ids following the maximum existing id, in the order the writes were received."""
    max_id = existing.agg(F.max("id")).first()[0] or 0
    return (
        with_row_number(writes, [], WRITE_ORDER)
        .withColumn("id", col("place") + max_id)
        .drop("place")
    )


def _with_audit_timestamps(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"created_at": col("received_at"), "updated_at": col("received_at")}
    )
