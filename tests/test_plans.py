"""Tests for batch job behavior across reruns, failures and source changes."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from kinlake import schemas
from kinlake.defaults import CUTOFF, RUN_DATE
from kinlake.operators.rows import conform_to_schema
from kinlake.plans import audit, queries, refine
from kinlake.plans.backfill import backfill
from kinlake.plans.daily import run_daily, find_stale_read_mark_days
from kinlake.plans.extract import export_node_properties, extract_tables
from kinlake.plans.snapshot import run_users_snapshot
from kinlake.sources.lake import Layer, NotWrittenError
from kinlake.sources.stores import Sources
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    get_data_file_mtimes,
    run_sql_definition,
    create_df,
    rows_of,
    run_duckdb_query,
    event_store_uuid,
    utc,
    write_tables,
)


def test_daily_run_can_be_retried_after_failure(
    spark, awkward_dir, lake, warehouse, monkeypatch
):
    sources = Sources.from_folder(spark, awkward_dir)
    original_write = lake.write

    def fail_on_silver_purchases(layer, table, rows, day=None):
        if (layer, table) == (Layer.SILVER, schemas.PURCHASES):
            rows = rows.withColumn("currency", raise_error("power cut").cast("string"))
        original_write(layer, table, rows, day)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(lake, "write", fail_on_silver_purchases)
        run_daily(sources, lake, warehouse, RUN_DATE)
    assert not get_data_file_mtimes(f"{lake.root}/gold")

    assert_matches_definition(
        run_daily(sources, lake, warehouse, RUN_DATE), awkward_dir, "daily_run"
    )
    for gold, target in schemas.GOLD_TO_WAREHOUSE.items():
        assert_matches_definition(
            conform_to_schema(warehouse.read(target), gold),
            awkward_dir,
            gold.name.removeprefix("global_"),
        )


def test_only_read_marks_timestamped_before_cutoff_count(
    spark, tmp_path, lake, warehouse
):
    read_at = {
        "earlier": utc("2024-01-03"),
        "today": utc("2024-01-30 23:59"),
        "later": CUTOFF,
        "undated": None,
    }
    tables = {
        schemas.NOTIFICATIONS: [
            (
                event_store_uuid("user", 1),
                utc("2024-01-02"),
                event_store_uuid("notification", index),
                text,
                "SEEN",
                None,
            )
            for index, text in enumerate(read_at)
        ],
        schemas.READ_MARKS: [
            (index, 1, index, "read", ts) for index, ts in enumerate(read_at.values())
        ],
    }
    sources = Sources.from_folder(spark, write_tables(tmp_path / "source", tables))
    assert find_stale_read_mark_days(sources, lake, RUN_DATE, CUTOFF) == [
        date(2024, 1, 3)
    ]

    run_daily(sources, lake, warehouse, RUN_DATE)
    outcomes = dict(
        rows_of(
            warehouse.read(schemas.WAREHOUSE_IMPACT).select(
                "content_notif", "is_success"
            )
        )
    )
    assert outcomes == {
        "earlier": True,
        "today": True,
        "later": False,
        "undated": False,
    }
    assert find_stale_read_mark_days(sources, lake, date(2024, 1, 31), CUTOFF) == []

    write_tables(
        tmp_path / "source",
        {schemas.READ_MARKS: [(9, 1, 3, "read", utc("2024-01-03 08:00"))]},
        part="late",
    )
    assert find_stale_read_mark_days(sources, lake, date(2024, 1, 31), CUTOFF) == [
        date(2024, 1, 3)
    ]


def test_incremental_run_applies_updated_late_and_deleted_read_marks_before_cutoff(
    spark, tmp_path, lake, warehouse
):
    texts = [
        "moved",
        "late",
        "deleted",
        "edited",
        "before the cut-off",
        "after the cut-off",
    ]
    notifications = [
        (
            event_store_uuid("user", 1),
            utc("2024-01-02"),
            event_store_uuid("notification", index),
            text,
            "SEEN",
            None,
        )
        for index, text in enumerate(texts)
    ]

    def run_and_get_successes(run_date, read_marks, cutoff=None):
        rows = [
            (texts.index(text), 1, texts.index(text), status, utc(ts))
            for text, status, ts in read_marks
        ]
        source_dir = write_tables(
            tmp_path / str(run_date),
            {schemas.NOTIFICATIONS: notifications, schemas.READ_MARKS: rows},
        )
        run_daily(
            Sources.from_folder(spark, source_dir), lake, warehouse, run_date, cutoff
        )
        return {
            row[1]
            for row in rows_of(
                warehouse.read(schemas.WAREHOUSE_IMPACT).filter("is_success")
            )
        }

    initial_marks = [
        ("moved", "read", "2024-01-03"),
        ("deleted", "read", "2024-01-04"),
        ("edited", "read", "2024-01-05"),
    ]
    assert run_and_get_successes(date(2024, 1, 29), initial_marks) == {
        "moved",
        "deleted",
        "edited",
    }
    updated_marks = [
        ("moved", "read", "2024-01-30"),
        ("late", "read", "2024-01-03"),
        ("edited", "unread", "2024-01-05"),
        ("before the cut-off", "read", "2024-01-31 05:00"),
        ("after the cut-off", "read", "2024-01-31 06:00"),
    ]
    assert run_and_get_successes(RUN_DATE, updated_marks, utc("2024-01-31 06:00")) == {
        "moved",
        "late",
        "before the cut-off",
    }


def test_daily_run_row_counts_do_not_rescan_bronze(spark, empty_dir):
    assert not [
        path
        for path in queries.daily_run(spark, empty_dir).inputFiles()
        if "/bronze/" in path
    ]


def test_warehouse_restore_reports_diff_between_run_dates(spark, tmp_path, awkward_dir):
    def compute_gold_rows(cutoff):
        def is_before_cutoff(table, row):
            ts = row[list(table.columns).index(table.time_column)]
            return ts is not None and ts < utc(cutoff)

        tables = generate_edge_case_tables(seed=1)
        inputs = {
            table: [row for row in tables[table] if is_before_cutoff(table, row)]
            for table in refine.GOLD_INPUTS
        }
        source_dir = write_tables(tmp_path / cutoff, inputs)
        column_indexes = {
            "user_activity_per_day": (1, 3),
            "notif_impact_per_day": (2, 4),
        }
        return {
            (f"gold_{name}", row[date_index], row[time_index], row)
            for name, (date_index, time_index) in column_indexes.items()
            for row in run_sql_definition(source_dir, name)
        }

    restored = compute_gold_rows("2024-01-16")
    replaced = compute_gold_rows("2024-01-31")
    before, after, changed = (
        Counter(row[:2] for row in rows)
        for rows in (replaced, restored, restored ^ replaced)
    )
    expected = [
        (
            *key,
            before[key],
            after[key],
            changed[key],
            0,
            sum(row[2] for row in restored if row[:2] == key),
        )
        for key in before | after
    ]
    assert restored and changed
    assert_same_rows(rows_of(queries.warehouse_restore(spark, awkward_dir)), expected)


def test_node_export_infers_columns_from_properties(spark, lake):
    def export_nodes(*nodes):
        nodes_df = spark.createDataFrame(
            [(node,) for node in nodes], "properties map<string, string>"
        )
        exported_df = export_node_properties(nodes_df, lake)
        return exported_df.columns, set(rows_of(exported_df))

    special_text = ' "NA",\n'
    assert export_nodes({"ds": "1"}, {"ds": "2", "a.b": special_text}) == (
        ["a.b", "ds"],
        {(None, "1"), (special_text, "2")},
    )
    assert export_nodes({"ds": "3", "other": "x"}) == (["ds", "other"], {("3", "x")})
    assert export_nodes() == (["id"], set())


def test_each_step_raises_on_missing_partition(lake, warehouse):
    with pytest.raises(NotWrittenError):
        refine.bronze_to_silver(lake, schemas.EVENT_TABLES, RUN_DATE, CUTOFF)
    with pytest.raises(NotWrittenError):
        refine.build_user_activity(lake, RUN_DATE)
    with pytest.raises(NotWrittenError):
        refine.build_notification_impact(lake, RUN_DATE)
    with pytest.raises(NotWrittenError):
        refine.load_warehouse(lake, warehouse, RUN_DATE)


def test_silver_has_parsed_timestamps_and_string_ids(spark, awkward_dir, lake):
    tables = [schemas.USERS, schemas.MEMBERSHIPS]
    extract_tables(Sources.from_folder(spark, awkward_dir), lake, tables, RUN_DATE)
    refine.bronze_to_silver(lake, tables, RUN_DATE, CUTOFF)
    users_df, memberships_df = (
        spark.read.parquet(lake.folder(Layer.SILVER, table, RUN_DATE))
        for table in tables
    )
    assert dict(users_df.dtypes)["created_at"] == "timestamp"
    assert_matches_definition(memberships_df, awkward_dir, "clean_memberships")


def test_earlier_backup_is_restorable_after_later_load(spark, lake, warehouse):
    days = [date(2024, 1, 1), date(2024, 1, 2)]
    for day in days:
        rows_by_table = {
            schemas.USER_ACTIVITY: [("ann", day, 1, 5, 0, 0.0)],
            schemas.NOTIFICATION_IMPACT: [],
        }
        for table in rows_by_table:
            lake.write(
                Layer.GOLD, table, create_df(spark, table, rows_by_table[table]), day
            )
        refine.load_warehouse(lake, warehouse, day)
        assert rows_of(warehouse.read(schemas.WAREHOUSE_ACTIVITY).select("date")) == [
            (day,)
        ]
    refine.restore_warehouse(lake, warehouse, days[0])
    assert rows_of(warehouse.read(schemas.WAREHOUSE_ACTIVITY).select("date")) == [
        (days[0],)
    ]


def test_backfill_supports_overlapping_ranges_and_clears_emptied_partitions(
    spark, awkward_dir, empty_dir, lake, warehouse
):
    start_date, end_date = date(2024, 1, 23), RUN_DATE
    sources = Sources.from_folder(spark, awkward_dir)
    backfill(sources, lake, warehouse, start_date, date(2024, 1, 24))
    backfill(sources, lake, warehouse, date(2024, 1, 24), end_date)
    full_counts = [
        row
        for row in run_sql_definition(awkward_dir, "backfill_days")
        if row[0] >= start_date
    ]
    assert_same_rows(
        rows_of(audit.count_rows_per_day(lake, warehouse, start_date, end_date)),
        full_counts,
    )

    backfill(Sources.from_folder(spark, empty_dir), lake, warehouse, end_date, end_date)
    counts_after_clear = [
        (day, table, 0 if day == end_date else count)
        for day, table, count in full_counts
    ]
    assert counts_after_clear != full_counts
    assert_same_rows(
        rows_of(audit.count_rows_per_day(lake, warehouse, start_date, end_date)),
        counts_after_clear,
    )


def test_users_snapshot_keeps_initial_load_and_excludes_passwords(
    spark, sample_dir, empty_dir, lake, warehouse
):
    run_users_snapshot(Sources.from_folder(spark, sample_dir), lake, warehouse)
    bronze_text = "".join(
        path.read_text()
        for path in get_data_file_mtimes(lake.folder(Layer.BRONZE, schemas.USERS))
    )
    _, passwords = run_duckdb_query(
        sample_dir, "SELECT password FROM app_users WHERE length(password) > 7"
    )
    assert passwords and not any(
        secret in bronze_text for (secret,) in [*passwords, ("password",)]
    )

    rerun_df = run_users_snapshot(
        Sources.from_folder(spark, empty_dir), lake, warehouse
    )
    assert_matches_definition(rerun_df, sample_dir, "users_snapshot_load")
