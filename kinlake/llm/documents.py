"""Helpers for reading corpus tables and assigning document keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from kinlake.operators.joins import broadcast_if_small, skew_join
from kinlake.runtime import get_shuffle_partitions


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame if it has too few input files to use half of the cores."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(max(parallelism, get_shuffle_partitions(spark)))
        if 2 * len(df.inputFiles()) < parallelism
        else df
    )


def sample_by_hash(df: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest hashes of ``column``, independent of partitioning.

    Rows are prefiltered to a small multiple of ``max_rows``, so the final sort stays small for any number of tasks.
    """
    normalized_hash = xxhash64(column) / 2.0**64 + 0.5
    return (
        df.filter(normalized_hash <= 4 * max_rows / max(df.count(), 1))
        .orderBy(normalized_hash)
        .limit(max_rows)
    )


def text_or_empty(text: Column | str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("string"), lit("")
    )


def with_document_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return each document as ``key``, ``text`` (never null) and a ``row`` struct of the original columns.

    The composite key holds the ``id`` and a hash of the text, so it also distinguishes rows with null or duplicate
    ids and is null-safe in joins. Nesting the input in ``row`` avoids name collisions with an operator's columns.
    """
    text = text_or_empty(text_column)
    key = struct(col(id_column).alias("id"), xxhash64(text).alias("text_hash"))
    return docs.select(key.alias("key"), text.alias("text"), struct("*").alias("row"))


def join_key_table(
    df: DataFrame, key_table: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join wide rows to a materialized table of keys and numeric values.

    The key table is broadcast if its row count is small, which avoids shuffling the texts. Otherwise a shuffle
    join is used.
    """
    return skew_join(df, broadcast_if_small(key_table, key_table.count()), on, how)
