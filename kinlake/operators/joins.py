"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from kinlake.runtime import get_shuffle_partitions

BROADCAST_ROW_LIMIT = 500_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit. Intended for a few ID and numeric columns."""
    return broadcast(df) if row_count <= BROADCAST_ROW_LIMIT else df


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force the next join of ``df`` to be a sort-merge join, regardless of the size of either side.

    Every broadcast is first collected on the driver, and Spark only limits the size of each one. In a loop they
    can add up to many times the input size.
    """
    return df.hint("merge")


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that stays eligible for adaptive query execution (AQE) skew handling.

    Spark splits a skewed join partition only if both sides come directly from a shuffle introduced for that
    join and nothing downstream relies on its partitioning. The common case of joining rows to a per-key
    aggregate does not qualify, because the aggregate's shuffle is reused, so the hot key ends up in one
    task. Wrapping the join keys in an identity expression before and after the join forces dedicated
    shuffles. A side that Spark measures to be small is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    wrapped_keys = {key: greatest(key, key) for key in keys}
    return (
        left.withColumns(wrapped_keys)
        .join(right.withColumns(wrapped_keys), keys, how)
        .withColumns(wrapped_keys)
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, on: str, rows_per_part: int = 2000
) -> DataFrame:
    """Perform a salted inner join for distinct left rows that each match many right rows.

    Spark sizes and splits join tasks by input bytes, so it misses keys that are moderate in both inputs
    but very large in the output. Each key's left rows are hashed into salt buckets of about ``rows_per_part``
    rows. Right rows are replicated, once per bucket, only for keys with multiple buckets.
    """
    salt_counts = (
        left.groupBy(on)
        .agg(ceil(count("*") / rows_per_part).alias("_parts"))
        .filter(col("_parts") > 1)
    )
    n_salts = coalesce("_parts", lit(1))
    salted = skew_join(left, salt_counts, on, "left").withColumn(
        "_part", pmod(xxhash64(*left.columns), n_salts)
    )
    replicated = skew_join(right, salt_counts, on, "left").withColumn(
        "_part", explode(sequence(lit(0), n_salts - 1))
    )
    keys = [on, "_part"]
    n_partitions = get_shuffle_partitions(left.sparkSession)
    return (
        salted.repartition(n_partitions, *keys)
        .join(replicated.repartition(n_partitions, *keys), keys)
        .drop("_parts", "_part")
    )
