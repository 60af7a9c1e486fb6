"""Type inference for bronze string columns, with per-type counts that show what prevents a narrower type."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, explode, lit, when

from kinlake.functions.text import is_full_match
from kinlake.functions.times import parse_timestamp_lenient
from kinlake.operators.rows import (
    conform_to_schema,
    empty_text_to_null,
    union_with_label,
    union_all,
)
from kinlake.schemas import Table

INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|-?Infinity|NaN"

CELL_TYPES = ("missing", "integers", "decimals", "times", "texts")


def infer_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return per-type value counts and the narrowest compatible type for each column of all-string tables.

    Each value is counted under the first type it matches. Integers that overflow 64 bits count as decimals.
    """
    counts_df = (
        union_with_label({name: _classify_cells(df) for name, df in tables.items()})
        .groupBy("table_name", "column_name")
        .agg(
            *(
                count_if(col("kind") == cell_type).alias(cell_type)
                for cell_type in CELL_TYPES
            )
        )
    )
    numeric_count = col("integers") + col("decimals")
    non_missing_count = numeric_count + col("times") + col("texts")
    inferred_type = (
        when(non_missing_count == 0, "string")
        .when(non_missing_count == col("integers"), "bigint")
        .when(non_missing_count == numeric_count, "double")
        .when(non_missing_count == col("times"), "timestamp")
        .otherwise("string")
    )
    return counts_df.select(
        "table_name", "column_name", inferred_type.alias("inferred_type"), *CELL_TYPES
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast an all-string DataFrame, such as bronze data without a declared schema, to its inferred types."""
    column_types = dict(
        infer_types({"untyped": df}).select("column_name", "inferred_type").collect()
    )
    return conform_to_schema(
        empty_text_to_null(df),
        Table("untyped", {name: column_types[name] for name in df.columns}),
    )


def _classify_cells(df: DataFrame) -> DataFrame:
    """Unpivot and classify each cell, adding a placeholder row per column so empty tables are still reported."""
    cells_df = df.unpivot([], df.columns, "column_name", "cell")
    header_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    return union_all(
        [
            cells_df.select("column_name", _infer_cell_type(col("cell")).alias("kind")),
            header_df,
        ]
    )


def _infer_cell_type(cell: Column) -> Column:
    # Fast path: most values start with a letter and can be classified as text without regex matching.
    is_text = (cell >= "A") & ~cell.isin("NaN", "Infinity")
    return (
        when(cell.isNull() | (cell == ""), "missing")
        .when(is_text, "texts")
        .when(
            is_full_match(cell, INTEGER_PATTERN) & cell.try_cast("bigint").isNotNull(),
            "integers",
        )
        .when(is_full_match(cell, DECIMAL_PATTERN), "decimals")
        .when(parse_timestamp_lenient(cell).isNotNull(), "times")
        .otherwise("texts")
    )
