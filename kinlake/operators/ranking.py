"""Skew-resistant row selection and ranking. No operator shuffles all rows of a key to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from kinlake.operators.joins import skew_join
from kinlake.runtime import materialize

POSITIONS_PER_BLOCK = 1000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus any ``extra_aggs`` computed over all rows of the key.

    Ties are broken by the remaining columns, so the result does not depend on input order.
    """
    return _select_row_per_key(df, keys, order_by, F.min, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``. See :func:`first_per_key` for details."""
    return _select_row_per_key(df, keys, order_by, F.max, extra_aggs)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    agg_df = df.groupBy(*keys).agg(
        agg_fn(struct(*order_by, *other_cols)).alias("_row"), *extra_aggs
    )
    original_cols = [name if name in keys else f"_row.{name}" for name in df.columns]
    return agg_df.select(*original_cols, *agg_df.columns[len(keys) + 1 :])


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank`` column.

    For ``k`` up to 1000, Spark also applies the limit before the shuffle, so each input partition shuffles
    at most ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number per group as ``place``. Keys must be non-null and the ordering must have no ties.

    Rows are range-partitioned, so a large group is spread over many tasks. Each partition numbers its rows
    locally, and offsets are computed from a single count per group and partition.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    id_cols = {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    indexed_df = materialize(sorted_df.withColumns(id_cols))
    stats_df = indexed_df.groupBy(*keys, "_range").agg(
        count("*").alias("_rows"), F.max("_row").alias("_last")
    )
    offset = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range")) - col(
        "_last"
    )
    joined_df = skew_join(
        indexed_df,
        stats_df.select(*keys, "_range", offset.alias("_shift")),
        [*keys, "_range"],
    )
    return joined_df.select(*df.columns, (col("_row") + col("_shift")).alias("place"))


def explode_positions(df: DataFrame, max_position: Column) -> DataFrame:
    """Repeat each row for every ``place`` from 1 to ``max_position``, exploding in blocks to keep arrays small."""
    blocks_df = df.withColumn(
        "_first", explode(sequence(lit(1), max_position, lit(POSITIONS_PER_BLOCK)))
    )
    block_end = least(col("_first") + POSITIONS_PER_BLOCK - 1, max_position)
    return blocks_df.withColumn("place", explode(sequence("_first", block_end))).drop(
        "_first"
    )
