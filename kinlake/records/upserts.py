"""Upserts into keyed tables with last-write-wins semantics."""

from pyspark.sql import DataFrame

from kinlake.operators.ranking import last_per_key
from kinlake.records.validation import (
    RecordType,
    filter_valid_records,
    validate,
    validate_and_store,
)
from kinlake.sources.versioned import VersionedTable

# Writes are ordered by when the API received them, not by any timestamp in the request body.
WRITE_ORDER = ("received_at", "request_id")


def get_latest_records(requests: DataFrame, record_type: RecordType) -> DataFrame:
    """Return the latest valid record for each key in a request log."""
    return last_per_key(
        filter_valid_records(validate(requests, record_type)),
        record_type.key,
        WRITE_ORDER,
    )


def upsert(
    requests: DataFrame,
    record_type: RecordType,
    table_folder: str,
    log_folder: str,
    max_parts: int = 1,
) -> DataFrame:
    """Upsert a batch of requests into the table in ``table_folder`` and return the updated table.

    Invalid records are quarantined in the new ``log_folder``. Stored rows keep their write timestamp, so batches
    may arrive out of order or be replayed. Readers see the previous state until the merge completes. If batches are
    small relative to the table, increase ``max_parts`` to let that many accumulate before compaction.
    """
    writes = filter_valid_records(validate_and_store(requests, record_type, log_folder))
    return merge_writes(writes, record_type, table_folder, max_parts)


def merge_writes(
    writes: DataFrame, record_type: RecordType, table_folder: str, max_parts: int = 1
) -> DataFrame:
    """Merge already validated writes and return the updated table. See :func:`upsert`."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return last_per_key(df, record_type.key, WRITE_ORDER)

    table = VersionedTable(
        writes.sparkSession, table_folder, dict(writes.dtypes), deduplicate
    )
    table.append(deduplicate(writes))
    table.compact(max_parts)
    return table.read()
