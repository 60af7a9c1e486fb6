"""Sinks that start streaming queries and persist streaming aggregation updates as tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kinlake.operators.ranking import last_per_key
from kinlake.runtime import apply_default_settings
from kinlake.sources.versioned import Merge, VersionedTable

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Compact a table once a read would have to merge more than this many directories.
MAX_PARTS = 24

# Retain superseded files for this many micro-batches so that in-flight reads can finish.
RETAINED_VERSIONS = 60

# Maximum number of changed keys to look up via Parquet page indexes before falling back to a scan.
MAX_LOOKUP_KEYS = 400

ARRIVALS = "arrivals"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Target:
    """A job's output and checkpoint directory, and its trigger interval.

    ``every`` is an interval such as ``"1 minute"``. If unset, the job processes all available data and
    stops. In both cases, restarting it with the same folder resumes from the checkpoint.
    """

    folder: str
    every: str | None = None


@dataclass(frozen=True)
class LiveTable:
    """Running streaming queries and the table they maintain. ``read`` returns its contents at any time."""

    streams: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until all queries terminate and return the result. If one fails, the others are stopped."""
        active_queries = list(self.streams)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop all queries. Committed micro-batches are preserved."""
        for query in self.streams:
            query.stop()

    def shown_as(self, transform: Transform) -> LiveTable:
        """Return a ``LiveTable`` over the same queries that applies ``transform`` on every read."""
        return LiveTable(self.streams, lambda: transform(self.read()))


def append_files(
    rows: DataFrame, target: Target, name: str, partition_by: Sequence[str] = ()
) -> LiveTable:
    """Append a stream to the Parquet table ``name``. Spark's file sink log provides exactly-once semantics."""
    spark = rows.sparkSession
    path = f"{target.folder}/{name}"
    writer = (
        rows.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return LiveTable(
        [_start(spark, writer, target, name)],
        lambda: spark.read.schema(rows.schema).parquet(path),
    )


def upsert_latest(
    updates_df: DataFrame, keys: Sequence[str], target: Target, name: str
) -> LiveTable:
    """Upsert a streaming aggregation's updates into the table ``name``, keeping the latest row per key."""
    table = _KeyedTable(updates_df, keys, f"{target.folder}/{name}")
    return LiveTable(
        [_start_foreach_batch(updates_df, table.update, target, name)], table.read
    )


def maintain_summary(
    updates_df: DataFrame,
    keys: Sequence[str],
    target: Target,
    name: str,
    *,
    entry: Transform,
    combine: Merge,
    reversal: Transform | None = None,
) -> LiveTable:
    """Maintain a chained streaming aggregation, which Spark natively supports only with a watermark.

    The latest row per key is stored in ``<name>_detail``. ``entry`` maps changed rows to deltas for the table
    ``name``, the optional ``reversal`` maps the rows they replace to retractions, and ``combine`` aggregates
    both. The summary is updated incrementally, never recomputed. With ``reversal``, the updates must include
    a per-key ``arrivals`` count: a key seen only once has nothing to retract, so its lookup is skipped.
    """
    detail_table = _KeyedTable(updates_df, keys, f"{target.folder}/{name}_detail")
    columns = dict(combine(entry(detail_table.read())).dtypes)
    summary_table = VersionedTable(
        updates_df.sparkSession, f"{target.folder}/{name}", columns, combine
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changed_df = detail_table.update(batch, batch_id)
        deltas_df = entry(changed_df)
        if reversal:
            replaced_df = detail_table.replaced_by(
                changed_df.filter(col(ARRIVALS) > 1), batch_id
            )
            deltas_df = deltas_df.unionByName(reversal(replaced_df))
        summary_table.append(combine(deltas_df), batch_id)
        _vacuum(summary_table)

    return LiveTable(
        [_start_foreach_batch(updates_df, process_batch, target, name)],
        summary_table.read,
    )


class _KeyedTable:
    """Upsert table with one version per micro-batch, so replaying a batch after a crash is idempotent.

    Rows are sorted by key hash, so a batch reads only the Parquet pages that contain its keys.
    """

    def __init__(self, updates_df: DataFrame, keys: Sequence[str], folder: str):
        self._keys = list(keys)
        columns = {
            **dict(updates_df.dtypes),
            "batch_id": "bigint",
            "key_hash": "bigint",
        }
        self._table = VersionedTable(
            updates_df.sparkSession, folder, columns, self._latest, sorted_by="key_hash"
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id", "key_hash")

    def update(self, batch: DataFrame, batch_id: int) -> DataFrame:
        versioned_df = batch.withColumns(
            {"batch_id": lit(batch_id), "key_hash": xxhash64(*self._keys)}
        )
        changed_df = self._table.append(versioned_df, batch_id)
        _vacuum(self._table)
        return changed_df.drop("batch_id", "key_hash")

    def replaced_by(self, changed_df: DataFrame, batch_id: int) -> DataFrame:
        history_df = self._table.read_unmerged(before=batch_id)
        key_hashes = [
            row[0]
            for row in changed_df.select(xxhash64(*self._keys)).take(
                MAX_LOOKUP_KEYS + 1
            )
        ]
        if len(key_hashes) <= MAX_LOOKUP_KEYS:
            history_df = history_df.filter(_equals_any("key_hash", key_hashes))
        return self._latest(history_df.join(changed_df, self._keys, "left_semi")).drop(
            "batch_id", "key_hash"
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, self._keys, ["batch_id"])


def _equals_any(column: str, values: Sequence[int]) -> str:
    """Build a balanced OR tree of equality predicates. An IN list would prune Parquet pages only by its min and max."""
    if len(values) <= 1:
        return f"{column} = {values[0]}L" if values else "false"
    mid = len(values) // 2
    return (
        f"({_equals_any(column, values[:mid])} OR {_equals_any(column, values[mid:])})"
    )


def _vacuum(table: VersionedTable) -> None:
    table.compact(MAX_PARTS)
    table.discard_superseded(RETAINED_VERSIONS)


def _start_foreach_batch(
    updates_df: DataFrame,
    store: Callable[[DataFrame, int], object],
    target: Target,
    name: str,
) -> StreamingQuery:
    return _start(
        updates_df.sparkSession,
        updates_df.writeStream.outputMode("update").foreachBatch(store),
        target,
        name,
    )


def _start(
    spark: SparkSession, writer: DataStreamWriter, target: Target, name: str
) -> StreamingQuery:
    trigger = (
        {"processingTime": target.every} if target.every else {"availableNow": True}
    )
    writer = writer.option(
        "checkpointLocation", f"{target.folder}/progress/{name}"
    ).trigger(**trigger)
    # A query copies the session config on start, so these settings can be unset immediately afterwards.
    applied_keys = apply_default_settings(spark, STATE_STORE_SETTINGS)
    try:
        return writer.start()
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
