"""Bulk lookups, implemented as joins against a DataFrame of lookup keys. Unmatched keys return no rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    size,
    sort_array,
    struct,
)

from kinlake.functions.numbers import floor_div
from kinlake.operators.joins import skew_join
from kinlake.operators.ranking import with_row_number
from kinlake.operators.rows import drop_incomplete_rows
from kinlake.runtime import materialize

PROFILE_COLUMNS = ("id", "first_name", "last_name", "email")
MEMBERS_PER_PAGE = 10_000


def lookup_users(users: DataFrame, lookup_keys: DataFrame | None = None) -> DataFrame:
    """Inner join ``lookup_keys`` to public user profiles on ``id``, or return all profiles if it is omitted."""
    profiles = users.select(*PROFILE_COLUMNS)
    return profiles if lookup_keys is None else skew_join(lookup_keys, profiles, "id")


def lookup_records(records: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Return the records whose ``key`` is in ``lookup_keys``. Repeated lookup keys do not duplicate records."""
    return skew_join(
        records, lookup_keys.select(key).distinct(), key, "left_semi"
    ).select(*records.columns)


def paginate_group_members(
    memberships: DataFrame, users: DataFrame, page_members: int = MEMBERS_PER_PAGE
) -> DataFrame:
    """Split each group's member profiles, ordered by id, into zero-indexed pages of size ``page_members``.

    The last page may be smaller. Only groups that span multiple pages require a distributed sort.
    """
    id_columns = ("groups_id", "users_id")
    distinct_memberships = (
        drop_incomplete_rows(memberships, *id_columns)
        .select(*id_columns)
        .toDF("group_id", "id")
        .distinct()
    )
    profiles = materialize(lookup_users(users, distinct_memberships))
    large_groups = (
        profiles.groupBy("group_id").count().filter(col("count") > page_members)
    )
    ranked_profiles = with_row_number(
        skew_join(profiles, large_groups, "group_id", "left_semi"), ["group_id"], ["id"]
    )
    return (
        ranked_profiles.unionByName(
            skew_join(profiles, large_groups, "group_id", "left_anti").withColumn(
                "place", lit(1)
            )
        )
        .groupBy("group_id", floor_div(col("place") - 1, page_members).alias("page"))
        .agg(sort_array(collect_list(struct(*PROFILE_COLUMNS))).alias("members"))
    )


def lookup_groups(
    groups: DataFrame,
    memberships: DataFrame,
    users: DataFrame,
    lookup_keys: DataFrame,
    page_members: int = MEMBERS_PER_PAGE,
) -> DataFrame:
    """Look up groups by ``id``, returning one row per ``page`` of ``members``. An empty group has one empty page."""
    matched_memberships = lookup_records(
        memberships, lookup_keys.select(col("id").alias("groups_id")), "groups_id"
    )
    pages = paginate_group_members(
        matched_memberships, users, page_members
    ).withColumnRenamed("group_id", "id")
    return skew_join(
        pages, lookup_records(groups, lookup_keys, "id"), "id", "right"
    ).select(
        "id",
        "name",
        "description",
        coalesce("page", lit(0)).alias("page"),
        coalesce("members", array()).alias("members"),
    )


def groups_with_members(
    groups: DataFrame, memberships: DataFrame, users: DataFrame
) -> DataFrame:
    """Return every group with all its member profiles in a single array.

    The join and sort are distributed across the pages of :func:`paginate_group_members`. Only the final
    concatenation of a group's pages runs in a single task, because the result is a single row.
    """
    pages = sort_array(collect_list(struct("page", "members")))
    members_by_group = (
        paginate_group_members(memberships, users)
        .groupBy(col("group_id").alias("id"))
        .agg(flatten(pages["members"]).alias("members"))
    )
    members = coalesce("members", array())
    return groups.join(members_by_group, "id", "left").select(
        "id",
        "name",
        "description",
        size(members).cast("bigint").alias("member_count"),
        members.alias("members"),
    )
