"""Tests that streaming results match batch results regardless of arrival order, restarts and crashes."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from kinlake.catalog import discover_queries
from kinlake.runtime import run_concurrently
from kinlake.schemas import PURCHASES, READ_MARKS, SESSION_EVENTS
from kinlake.sources.stores import ParquetStore
from kinlake.streaming import jobs, queries, sinks
from kinlake.streaming.sinks import Target
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_definition,
    run_sql_definition,
    rows_of,
    count_scanned_rows,
    run_duckdb_query,
    utc,
    write_tables,
)

STREAMING_QUERIES = discover_queries("streaming")
NUM_BATCHES = 3


@pytest.fixture(scope="module")
def troubled_run(spark, tmp_path_factory):
    """Run every stream on three batches of out-of-order rows, restarting after each and crashing in the second.

    The crash is simulated by deleting the micro-batch's commit file, as if the process had died just
    after writing its output. The compaction threshold is lowered so that these few batches trigger it.
    """
    base_dir = tmp_path_factory.mktemp("streams")
    tables = {
        table: random.Random(0).sample(rows, len(rows))
        for table, rows in generate_edge_case_tables(seed=2).items()
    }

    def run_streams():
        tasks = [
            partial(
                query,
                spark.newSession(),
                f"{base_dir}/source",
                Target(f"{base_dir}/{name}"),
            )
            for name, query in STREAMING_QUERIES.items()
        ]
        return dict(zip(STREAMING_QUERIES, run_concurrently(spark, tasks), strict=True))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sinks, "MAX_PARTS", 1)
        for batch_id in range(NUM_BATCHES):
            batch_tables = {
                table: rows[batch_id::NUM_BATCHES] for table, rows in tables.items()
            }
            write_tables(base_dir / "source", batch_tables, part=f"delivery-{batch_id}")
            results = run_streams()
            if batch_id == 1:
                for path in [
                    *base_dir.glob("*/progress/*/commits/1"),
                    *base_dir.glob("*/progress/*/commits/.1.crc"),
                ]:
                    path.unlink()
    return base_dir, results


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_streaming_result_matches_batch_result(troubled_run, name):
    base_dir, results = troubled_run
    assert_matches_definition(results[name], base_dir / "source", name)


def test_invalid_records_are_quarantined_exactly_once(spark, troubled_run):
    base_dir, _ = troubled_run
    source_dir = base_dir / "source"
    quarantined_events_df = spark.read.parquet(
        f"{base_dir}/stream_session_events_to_silver/quarantine"
    )
    raw_rows = run_duckdb_query(source_dir, "FROM user_session_events")[1]
    valid_rows = run_sql_definition(source_dir, "dated_events")
    assert quarantined_events_df.count() == len(raw_rows) - len(valid_rows)

    quarantined_requests_df = spark.read.parquet(
        f"{base_dir}/stream_message_upserts/quarantine"
    )
    invalid_rows = [
        (row[0], row[2])
        for row in run_sql_definition(source_dir, "validate_message_records")
        if not row[1]
    ]
    assert sorted(
        rows_of(quarantined_requests_df.select("request_id", "errors"))
    ) == sorted(invalid_rows)


def test_silver_is_partitioned_by_event_date(troubled_run):
    assert Path(
        troubled_run[0], "stream_session_events_to_silver/silver/event_date=2024-01-30"
    ).is_dir()


def test_late_arriving_first_attempt_retracts_revenue_from_retry_hour(spark, tmp_path):
    for hour in ("11:00", "09:00"):
        attempt = ("ann", utc(f"2024-01-01 {hour}"), "order", "coins", 5.0, "EUR")
        source_dir = write_tables(
            tmp_path / "source", {PURCHASES: [attempt]}, part=hour[:2]
        )
        revenue_df = queries.stream_hourly_revenue(
            spark, source_dir, Target(f"{tmp_path}/job")
        )
        assert rows_of(revenue_df) == [(attempt[1], "EUR", 1, 5.0)]


@pytest.mark.parametrize(
    "keys", [1, 12, sinks.MAX_LOOKUP_KEYS, sinks.MAX_LOOKUP_KEYS + 1]
)
def test_small_batch_scans_only_pages_with_matching_keys(spark, tmp_path, keys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    existing_df = session.range(200_000, numPartitions=1).withColumn(
        "value", lit("old")
    )
    table = sinks._KeyedTable(existing_df, ["id"], str(tmp_path))
    table.update(existing_df, 0)
    replaced_df = table.replaced_by(
        table.update(session.range(keys).withColumn("value", lit("new")), 1), 1
    )
    assert 0 < count_scanned_rows(replaced_df) <= 2000 * keys
    assert sorted(rows_of(replaced_df)) == [(key, "old") for key in range(keys)]


def test_running_job_decrements_unread_count_when_notification_is_read(spark, tmp_path):
    sent_at = utc("2024-01-01")
    read_at = utc("2024-01-02")
    source_dir = write_tables(
        tmp_path / "source", {READ_MARKS: [(1, 7, 1, "unread", sent_at)]}
    )
    job = jobs.unread_counts(
        ParquetStore(spark, source_dir).stream(READ_MARKS),
        Target(f"{tmp_path}/job", "1 second"),
    )
    try:
        job.streams[0].processAllAvailable()
        assert rows_of(job.read()) == [(7, 1, 1, sent_at)]
        write_tables(
            source_dir, {READ_MARKS: [(2, 7, 1, "READ", read_at)]}, part="later"
        )
        job.streams[0].processAllAvailable()
        assert rows_of(job.read()) == [(7, 1, 0, read_at)]
    finally:
        job.stop()


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, awkward_dir, tmp_path
):
    job = jobs.sessions(
        ParquetStore(spark, awkward_dir).stream(SESSION_EVENTS), Target(str(tmp_path))
    )
    job.wait()
    assert any(
        "rocksdb" in metric
        for metric in job.streams[0].lastProgress["stateOperators"][0]["customMetrics"]
    )
    assert all(spark.conf.get(key, None) is None for key in sinks.STATE_STORE_SETTINGS)
