"""Generic DataFrame filters, casts, unions and counts."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from kinlake.functions.text import null_if_empty
from kinlake.functions.times import (
    as_interval,
    format_timestamp,
    interval_micros,
    parse_timestamp_strict,
)
from kinlake.schemas import INTERVAL, Table

# Conversions for which a plain cast would use the wrong unit or the session time zone.
CONVERSIONS = {
    ("bigint", INTERVAL): as_interval,
    (INTERVAL, "bigint"): interval_micros,
    ("string", "timestamp"): parse_timestamp_strict,
    ("timestamp", "string"): format_timestamp,
}


def drop_incomplete_rows(df: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows in which any required column is null or an empty string."""
    dtypes = dict(df.dtypes)
    conditions = [
        col(name) != "" if dtypes[name] == "string" else col(name).isNotNull()
        for name in required_cols
    ]
    return df.filter(reduce(and_, conditions))


def empty_text_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, matching a CSV round trip."""
    return df.withColumns(
        {
            name: null_if_empty(col(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    source_types = dict(df.dtypes)

    def cast_column(name: str, dtype: str) -> Column:
        convert = CONVERSIONS.get((source_types.get(name), dtype))
        return (convert(col(name)) if convert else col(name).cast(dtype)).alias(name)

    return df.select(
        *(cast_column(name, dtype) for name, dtype in table.columns.items())
    )


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(dtype).alias(name) for name, dtype in columns.items()))
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a label column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty tables, in a single job."""
    return union_with_label(
        {name: df.agg(count("*").alias("row_count")) for name, df in tables.items()}
    )
