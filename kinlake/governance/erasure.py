"""Erasure of user data from the relational, event and graph tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from kinlake.functions.ids import uuid5_key
from kinlake.operators.joins import broadcast_if_small, skew_join
from kinlake.operators.rows import count_table_rows
from kinlake.records.requests import with_path_id
from kinlake.runtime import materialize, run_concurrently
from kinlake.schemas import USER_COLUMNS, USERS, Table
from kinlake.sources.folders import write_and_read

OWNER_COLUMNS = ((USERS, "id"), *USER_COLUMNS)
PERSONAL_DATA_TABLES = tuple(dict.fromkeys(table for table, _ in OWNER_COLUMNS))


def get_erasure_user_ids(requests_df: DataFrame) -> DataFrame:
    """Return the ``id`` of each user who requested erasure, whether or not the account still exists."""
    return with_path_id(requests_df, "DELETE", "/users/", "id").select("id").distinct()


def erase_users(
    tables: Mapping[Table, DataFrame], user_ids_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write the tables to a new ``output_dir`` without the given users' rows and return removal counts per table.

    The output uses the source directory layout, so other jobs can read it. The inputs are not modified.
    """
    erasure_ids_df = materialize(
        user_ids_df.select("id", uuid5_key("user", "id").alias("uuid"))
    )
    erasure_ids_df = broadcast_if_small(erasure_ids_df, erasure_ids_df.count())

    def rewrite_table(table: Table) -> tuple[str, DataFrame]:
        retained_df = _exclude_users(table, tables[table], erasure_ids_df)
        return table.name, write_and_read(
            retained_df, f"{output_dir}/{table.name}.parquet"
        )

    output_tables = dict(
        run_concurrently(
            user_ids_df.sparkSession,
            [partial(rewrite_table, table) for table in tables],
        )
    )
    before_df = count_table_rows({table.name: df for table, df in tables.items()}).toDF(
        "table_name", "rows_before"
    )
    after_df = count_table_rows(output_tables).toDF("table_name", "rows_after")
    rows_removed = (col("rows_before") - col("rows_after")).alias("rows_removed")
    return before_df.join(after_df, "table_name").select(
        "table_name", "rows_before", rows_removed, "rows_after"
    )


def _exclude_users(table: Table, df: DataFrame, erasure_ids_df: DataFrame) -> DataFrame:
    for column in (
        column for owner_table, column in OWNER_COLUMNS if owner_table is table
    ):
        owner_id, join_key = (
            (lower(column), "uuid")
            if table.columns[column] == "string"
            else (col(column), "id")
        )
        owner_ids_df = erasure_ids_df.select(col(join_key).alias("_owner"))
        df = skew_join(
            df.withColumn("_owner", owner_id), owner_ids_df, "_owner", "left_anti"
        ).drop("_owner")
    return df
