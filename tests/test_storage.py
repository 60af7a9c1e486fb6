"""Tests for the lake, warehouse and versioned tables. The malformed files and adversarial strings are synthetic."""

import itertools
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from kinlake.operators.ranking import last_per_key
from kinlake.plans.refine import bronze_to_silver
from kinlake.runtime import unique_name
from kinlake.schemas import (
    MESSAGES,
    SESSION_EVENTS,
    USER_ACTIVITY,
    USER_SNAPSHOT,
    WAREHOUSE_ACTIVITY,
)
from kinlake.sources.lake import Layer, NotWrittenError
from kinlake.sources.versioned import VersionedTable
from kinlake.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    create_df,
    rows_of,
    utc,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))
DATED_EVENTS = SESSION_EVENTS.with_types({"ds": "date"})


def event(user_id):
    return user_id, utc("2024-01-01 10:00:00.000001"), "session", "START"


def activity(spark, *keys):
    return create_df(
        spark,
        USER_ACTIVITY,
        [(user_id, day, 1, 1_500_000, 2, 0.5) for user_id, day in keys],
    )


def stored_keys(warehouse):
    return sorted(rows_of(warehouse.read(WAREHOUSE_ACTIVITY).select("user_id", "date")))


def with_failing_column(df, column):
    return df.withColumn(column, raise_error(col(column)).cast("string"))


def write_and_read_raw_bronze(lake, csv_text):
    partition_dir = Path(
        lake.folder(Layer.BRONZE, SESSION_EVENTS, MONDAY).removeprefix("file:")
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0.csv").write_text(csv_text)
    (partition_dir / "_SUCCESS").touch()
    return lake.read(Layer.BRONZE, SESSION_EVENTS, MONDAY)


def test_special_characters_round_trip_through_bronze(spark, lake):
    texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product('a ",\\\r\n\t#\0\ufeff\x85', repeat=n)
    ]
    rows = [
        (text, utc("1969-12-31 23:59:59.999999"), "id", None, text) for text in texts
    ] + [(None,) * 5] * 2
    lake.write(Layer.BRONZE, MESSAGES, create_df(spark, MESSAGES, rows), MONDAY)
    assert_same_rows(rows_of(lake.read(Layer.BRONZE, MESSAGES, MONDAY)), rows)
    assert lake.read(Layer.BRONZE, MESSAGES, MONDAY).count() == len(rows)


def test_reordered_csv_header_raises(lake):
    df = write_and_read_raw_bronze(
        lake, "session_id,event_time,user_id,event_type\ns,2024-01-01,u,START\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        df.collect()


def test_malformed_event_time_raises(lake):
    df = write_and_read_raw_bronze(
        lake, "user_id,event_time,session_id,event_type\nu,12:30,s,START\n"
    )
    with pytest.raises(Exception, match="Unreadable time: 12:30"):
        df.collect()


@pytest.mark.parametrize("layer", [Layer.BRONZE, Layer.SILVER])
class TestLakeDays:
    def test_missing_partition_raises_but_empty_partition_is_readable(
        self, spark, lake, layer
    ):
        lake.write(layer, SESSION_EVENTS, create_df(spark, SESSION_EVENTS, []), MONDAY)
        assert rows_of(lake.read(layer, SESSION_EVENTS, MONDAY)) == []
        with pytest.raises(NotWrittenError):
            lake.read(layer, SESSION_EVENTS, TUESDAY)

    def test_partition_is_not_readable_after_failed_write(self, spark, lake, layer):
        with pytest.raises(Exception, match="broken"):
            df = create_df(spark, SESSION_EVENTS, [event("broken")]).repartition(2)
            lake.write(
                layer, SESSION_EVENTS, with_failing_column(df, "user_id"), MONDAY
            )
        assert lake.stored_days(layer, SESSION_EVENTS) == []
        with pytest.raises(NotWrittenError):
            lake.read_days(layer, SESSION_EVENTS, [MONDAY])

    def test_rerun_overwrites_only_target_partition(self, spark, lake, layer):
        for user_id, day in [("old", MONDAY), ("other", TUESDAY), ("new", MONDAY)]:
            lake.write(
                layer,
                SESSION_EVENTS,
                create_df(spark, SESSION_EVENTS, [event(user_id)]),
                day,
            )
        stored_rows = rows_of(lake.read_days(layer, SESSION_EVENTS, [MONDAY, TUESDAY]))
        assert_same_rows(
            stored_rows, [(*event("new"), MONDAY), (*event("other"), TUESDAY)]
        )

    def test_write_days_clears_target_partitions_without_rows_and_preserves_others(
        self, spark, lake, layer
    ):
        days = [MONDAY, TUESDAY, WEDNESDAY]
        lake.write_days(
            layer,
            SESSION_EVENTS,
            create_df(spark, DATED_EVENTS, [(*event("old"), day) for day in days]),
            days,
        )
        new_df = create_df(
            spark, DATED_EVENTS, [(*event("new"), MONDAY), (*event("new"), WEDNESDAY)]
        )
        lake.write_days(layer, SESSION_EVENTS, new_df, [MONDAY, TUESDAY])
        stored_rows = rows_of(lake.read_days(layer, SESSION_EVENTS, days))
        assert_same_rows(
            stored_rows, [(*event("new"), MONDAY), (*event("old"), WEDNESDAY)]
        )


def test_warehouse_replace_overwrites_entire_table(spark, warehouse):
    warehouse.replace(
        WAREHOUSE_ACTIVITY, activity(spark, ("old", MONDAY), ("old", TUESDAY))
    )
    assert len(stored_keys(warehouse)) == 2
    warehouse.replace(WAREHOUSE_ACTIVITY, activity(spark, ("new", TUESDAY)))
    result_df = warehouse.read(WAREHOUSE_ACTIVITY)
    assert dict(result_df.dtypes) == WAREHOUSE_ACTIVITY.columns
    assert rows_of(result_df) == [("new", TUESDAY, 1, timedelta(seconds=1.5), 2, 0.5)]


def test_failed_load_leaves_warehouse_unchanged(spark, warehouse):
    warehouse.replace(WAREHOUSE_ACTIVITY, activity(spark, ("old", MONDAY)))
    with pytest.raises(Exception, match="broken"):
        warehouse.replace(
            WAREHOUSE_ACTIVITY,
            with_failing_column(
                activity(spark, ("broken", MONDAY)).repartition(2), "user_id"
            ),
        )
    assert stored_keys(warehouse) == [("old", MONDAY)]


def test_replace_days_is_idempotent_and_preserves_other_partitions(spark, warehouse):
    warehouse.replace(
        WAREHOUSE_ACTIVITY, activity(spark, ("old", MONDAY), ("old", TUESDAY))
    )
    monday_dir = f"{warehouse.root}/{WAREHOUSE_ACTIVITY.name}/date={MONDAY}"
    original_mtimes = get_data_file_mtimes(monday_dir)
    for _ in range(2):
        warehouse.replace_days(
            WAREHOUSE_ACTIVITY,
            activity(spark, ("new", MONDAY), ("new", TUESDAY)),
            [TUESDAY],
        )
        assert stored_keys(warehouse) == [("new", TUESDAY), ("old", MONDAY)]
    warehouse.replace_days(WAREHOUSE_ACTIVITY, activity(spark), [TUESDAY])
    assert stored_keys(warehouse) == [("old", MONDAY)]
    assert original_mtimes and get_data_file_mtimes(monday_dir) == original_mtimes


@pytest.mark.parametrize(
    ("layer", "day"),
    [(Layer.BRONZE, None), (Layer.SILVER, MONDAY), (Layer.BACKUP, MONDAY)],
)
def test_failed_overwrite_preserves_existing_data(spark, lake, layer, day):
    lake.write(
        layer, SESSION_EVENTS, create_df(spark, SESSION_EVENTS, [event("ann")]), day
    )
    failing_df = with_failing_column(
        create_df(spark, SESSION_EVENTS, [event("broken")]).repartition(2), "user_id"
    )
    with pytest.raises(Exception, match="broken"):
        lake.write(layer, SESSION_EVENTS, failing_df, day)
    assert rows_of(lake.read(layer, SESSION_EVENTS, day)) == [event("ann")]


@pytest.mark.parametrize(
    "row", [("ann", "12:30", "session", "PING"), (None, "garbage", "session", "START")]
)
def test_malformed_timestamp_raises_even_if_row_is_filtered_out(spark, lake, row):
    raw_table = SESSION_EVENTS.with_types({"event_time": "string"})
    lake.write(Layer.BRONZE, raw_table, create_df(spark, raw_table, [row]), MONDAY)
    with pytest.raises(Exception, match="Unreadable time"):
        bronze_to_silver(lake, [SESSION_EVENTS], MONDAY, utc("2024-01-02"))


def test_new_catalog_discovers_existing_tables(spark, warehouse):
    warehouse.replace(WAREHOUSE_ACTIVITY, activity(spark, ("ann", MONDAY)))
    assert warehouse.create_if_absent(
        USER_SNAPSHOT, create_df(spark, USER_SNAPSHOT, [(1, *[None] * 5)])
    )

    reopened = Warehouse(spark, warehouse.root, unique_name("test"))
    assert not reopened.create_if_absent(
        USER_SNAPSHOT, create_df(spark, USER_SNAPSHOT, [(2, *[None] * 5)])
    )
    assert rows_of(reopened.sql("SELECT id FROM users")) == [(1,)]
    assert rows_of(
        reopened.sql("SELECT user_id, date FROM gold_user_activity_per_day")
    ) == [("ann", MONDAY)]
    assert spark.catalog.currentDatabase() == "default"


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "team's data"), unique_name("test"))
    warehouse.replace(WAREHOUSE_ACTIVITY, activity(spark, ("ann", MONDAY)))
    assert stored_keys(warehouse) == [("ann", MONDAY)]


def test_conflicting_database_location_raises(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="already lies in"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)


class TestVersionedTable:
    SCHEMA = "key int, n int, note string"

    @pytest.fixture
    def table(self, spark, tmp_path):
        columns = {"key": "int", "n": "int", "note": "string"}
        return VersionedTable(
            spark, str(tmp_path), columns, lambda df: last_per_key(df, ["key"], ["n"])
        )

    def test_compaction_rewrites_files_and_preserves_rows(self, spark, table):
        assert rows_of(table.read()) == []
        table.append(create_df(spark, self.SCHEMA, [(1, 1, "a"), (2, 1, "b")]))
        table.append(create_df(spark, self.SCHEMA, [(1, 2, "c")]))
        table.compact()
        assert all("snapshot" in path for path in table.read().inputFiles())
        table.append(create_df(spark, self.SCHEMA, [(2, 0, "late"), (3, 1, "d")]))
        assert_same_rows(rows_of(table.read()), [(1, 2, "c"), (2, 1, "b"), (3, 1, "d")])
        assert_same_rows(
            rows_of(table.read_unmerged(before=1)), [(1, 1, "a"), (2, 1, "b")]
        )

    def test_failed_append_preserves_previous_state(self, spark, table):
        table.append(create_df(spark, self.SCHEMA, [(1, 1, "a")]))
        with pytest.raises(Exception, match="broken"):
            table.append(
                with_failing_column(
                    create_df(spark, self.SCHEMA, [(1, 2, "broken")]).repartition(2),
                    "note",
                )
            )
        assert rows_of(table.read()) == [(1, 1, "a")]
        table.append(create_df(spark, self.SCHEMA, [(1, 2, "b")]))
        assert rows_of(table.read()) == [(1, 2, "b")]

    def test_compaction_merges_small_changes_without_rewriting_large_part(
        self, spark, table, tmp_path
    ):
        table.append(
            spark.range(50_000).selectExpr(
                "id AS key", "0 AS n", "md5(string(id)) AS note"
            )
        )
        base_files = set(table.read().inputFiles())
        for version in range(1, 6):
            table.append(create_df(spark, self.SCHEMA, [(version % 2, version, "new")]))
            table.compact(max_parts=3)
        assert base_files < set(table.read().inputFiles())
        assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 3
        assert_same_rows(
            rows_of(table.read().filter("n > 0")), [(0, 4, "new"), (1, 5, "new")]
        )
        assert table.read().count() == 50_000

    def test_discard_superseded_deletes_only_folders_written_by_same_instance(
        self, spark, table, tmp_path
    ):
        previous_run_table = VersionedTable(
            spark, str(tmp_path), dict(table.read().dtypes)
        )
        previous_run_table.append(create_df(spark, self.SCHEMA, [(0, 0, "a")]))
        for version in (1, 2, 3):
            table.append(create_df(spark, self.SCHEMA, [(version, version, "b")]))
            table.compact()
        table.discard_superseded(keep_versions=1)
        assert [Path(folder).name for folder in table.superseded(keep_versions=1)] == [
            "0000000000-changes"
        ]
        assert len(list(tmp_path.iterdir())) == 4
        assert (table.read().count(), table.read_unmerged(before=3).count()) == (4, 3)
