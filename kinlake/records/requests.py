"""Helpers for filtering the API request log by route."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substr

from kinlake.functions.text import is_full_match

# Up to 18 digits always fit in a 64-bit integer.
ID_PATTERN = r"[0-9]{1,18}"


def filter_post_requests(requests: DataFrame, path: str) -> DataFrame:
    """Return the POST requests that match ``path`` exactly."""
    return requests.filter((col("method") == "POST") & (col("path") == path))


def with_path_param(
    requests: DataFrame, method: str, prefix: str, output_column: str
) -> DataFrame:
    """Filter requests by ``method`` and path ``prefix``, and extract the rest of the path into ``output_column``."""
    matched_requests = requests.filter(
        (col("method") == method) & col("path").startswith(prefix)
    )
    return matched_requests.select(
        "request_id",
        "received_at",
        substr("path", lit(len(prefix) + 1)).alias(output_column),
    )


def with_path_id(
    requests: DataFrame, method: str, prefix: str, output_column: str
) -> DataFrame:
    """Filter to requests whose path is ``prefix`` plus a numeric id, and extract the id into ``output_column``."""
    matched_requests = with_path_param(requests, method, prefix, output_column).filter(
        is_full_match(col(output_column), ID_PATTERN)
    )
    return matched_requests.withColumn(
        output_column, col(output_column).try_cast("bigint")
    )
