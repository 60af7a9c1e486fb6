"""Tests for the API's bulk operations. All request bodies, passwords and file contents are synthetic."""

import os
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kinlake.records import files, inserts, lookups, queries, upserts
from kinlake.records.api_store import ApiStore
from kinlake.records.validation import (
    MESSAGE,
    NOTIFICATION,
    SIGN_UP,
    validate_and_store,
)
from kinlake.schemas import API_REQUESTS, FILE_UPLOADS, GROUPS, MEMBERSHIPS, USERS
from kinlake.sources.stores import ParquetStore
from kinlake.sources.versioned import VersionedTable
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
    create_df,
    rows_of,
    utc,
)


@pytest.fixture
def store(spark, awkward_dir):
    return ParquetStore(spark, awkward_dir)


def stored(store, table, base_dir):
    versioned_table = VersionedTable(
        store.spark, str(base_dir / table.name), table.columns
    )
    versioned_table.append(store.read(table))
    return versioned_table


def assert_ids_are_new(new_ids, existing_rows):
    assert new_ids and len(set(new_ids)) == len(new_ids)
    assert min(new_ids) > max(row[0] for row in existing_rows)


def test_invalid_requests_are_quarantined_and_passwords_are_not_stored(
    spark, store, tmp_path
):
    output_dir = f"{tmp_path}/sign_ups"
    validate_and_store(store.read(API_REQUESTS), SIGN_UP, output_dir)
    accepted_df, rejected_df = (
        spark.read.parquet(f"{output_dir}/screening={name}")
        for name in ("accepted", "quarantined")
    )
    assert set(rows_of(accepted_df.select("is_valid", F.size("errors") > 0))) == {
        (True, False)
    }
    assert set(rows_of(rejected_df.select("is_valid", F.size("errors") > 0))) == {
        (False, True)
    }
    assert "made-up-secret" not in str(rows_of(accepted_df) + rows_of(rejected_df))


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_inserts_match_sql_definitions_ignoring_ids(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_definition(
        queries.insert_users(spark, data_dir).drop("id"), data_dir, "sign_up_outcomes"
    )
    assert_matches_definition(
        queries.insert_groups(spark, data_dir).drop("id"), data_dir, "created_groups"
    )


def test_insert_users_is_idempotent(store, tmp_path):
    users = stored(store, USERS, tmp_path)
    existing_rows = rows_of(store.read(USERS))
    outcomes_df = inserts.insert_users(
        store.read(API_REQUESTS), users, f"{tmp_path}/first"
    )
    assert_matches_definition(outcomes_df.drop("id"), store.folder, "sign_up_outcomes")
    assert all(
        (outcome == "inserted") == (id_ is not None)
        for _, outcome, _, id_ in rows_of(outcomes_df)
    )
    inserted_rows = rows_of(
        outcomes_df.filter("outcome = 'inserted'").select("id", "email")
    )
    assert_ids_are_new([id_ for id_, _ in inserted_rows], existing_rows)

    rerun_df = inserts.insert_users(
        store.read(API_REQUESTS), users, f"{tmp_path}/second"
    )
    assert set(rows_of(rerun_df.select("outcome"))) == {("duplicate",), ("invalid",)}
    final_rows = rows_of(users.read())
    assert set(existing_rows) <= set(final_rows)
    assert_same_rows(
        [(row[0], row[3]) for row in final_rows if row not in existing_rows],
        inserted_rows,
    )


def test_insert_groups_is_idempotent_for_same_version(store, tmp_path):
    groups = stored(store, GROUPS, tmp_path)
    memberships = stored(store, MEMBERSHIPS, tmp_path)
    for attempt in range(2):
        created_df = inserts.insert_groups(
            store.read(API_REQUESTS),
            groups,
            memberships,
            store.read(USERS),
            f"{tmp_path}/log{attempt}",
            version=1,
        )
    assert_matches_definition(created_df.drop("id"), store.folder, "created_groups")
    new_groups = rows_of(created_df.select("id", "name", "member_ids"))
    existing_groups = rows_of(store.read(GROUPS))
    assert_ids_are_new([row[0] for row in new_groups], existing_groups)
    assert_same_rows(
        rows_of(groups.read().select("id", "name")),
        [row[:2] for row in existing_groups + new_groups],
    )
    new_memberships = [
        (group_id, user_id)
        for group_id, _, member_ids in new_groups
        for user_id in member_ids
    ]
    assert_same_rows(
        rows_of(memberships.read()), rows_of(store.read(MEMBERSHIPS)) + new_memberships
    )


@pytest.mark.parametrize(
    ("record", "name", "max_parts"),
    [(MESSAGE, "upsert_messages", 1), (NOTIFICATION, "upsert_notifications", 5)],
)
def test_upserts_are_idempotent_and_order_independent(
    store, tmp_path, record, name, max_parts
):
    for batch_id, remainder in enumerate([1, 0, 1]):
        requests_df = store.read(API_REQUESTS).filter(
            col("request_id") % 2 == remainder
        )
        result_df = upserts.upsert(
            requests_df,
            record,
            f"{tmp_path}/table",
            f"{tmp_path}/log{batch_id}",
            max_parts,
        )
    assert_matches_definition(
        result_df.select(*record.columns, "request_id"), store.folder, name
    )


def test_unfiltered_user_lookup_returns_all_profiles(store):
    assert_same_rows(
        rows_of(lookups.lookup_users(store.read(USERS))),
        [row[:4] for row in rows_of(store.read(USERS))],
    )


def test_pagination_respects_page_size_and_covers_all_members(store):
    pages = sorted(
        rows_of(
            lookups.paginate_group_members(
                store.read(MEMBERSHIPS), store.read(USERS), page_members=3
            )
        )
    )
    assert max(len(members) for _, _, members in pages) == 3
    for group_id, *_, expected in run_sql_definition(
        store.folder, "groups_with_members"
    ):
        assert (
            sum((members for id_, _, members in pages if id_ == group_id), ())
            == expected
        )


def test_group_lookup_returns_minimum_number_of_pages(spark):
    users_df = spark.range(7).selectExpr(
        "id * 1000000 AS id", "'' AS first_name", "'' AS last_name", "'' AS email"
    )
    memberships_df = create_df(
        spark,
        MEMBERSHIPS,
        [(id_, n * 1_000_000) for id_, size in ((1, 7), (2, 3)) for n in range(size)],
    )
    groups_df = create_df(
        spark,
        GROUPS,
        [(group_id, "name", None, None, None) for group_id in (1, 2, 3, 4)],
    )
    pages = rows_of(
        lookups.lookup_groups(
            groups_df, memberships_df, users_df, spark.range(4), page_members=3
        )
    )
    page_sizes = sorted(
        (group_id, page, len(members)) for group_id, _, _, page, members in pages
    )
    assert page_sizes == [(1, 0, 3), (1, 1, 3), (1, 2, 1), (2, 0, 3), (3, 0, 0)]


def test_serving_same_batch_is_idempotent(spark, store, tmp_path):
    api = ApiStore(spark, str(tmp_path))
    api.load(store)

    def serve_and_collect_state():
        result = api.serve(store.read(API_REQUESTS), batch=1)
        assert_matches_definition(
            result.found["messages"].select(*MESSAGE.columns),
            store.folder,
            "lookup_messages",
        )
        return list(
            map(
                rows_of,
                (
                    result.outcomes,
                    api.users.read(),
                    api.groups.read(),
                    api.memberships.read(),
                ),
            )
        )

    for initial_rows, rerun_rows in zip(
        serve_and_collect_state(), serve_and_collect_state(), strict=True
    ):
        assert_same_rows(rerun_rows, initial_rows)


def test_file_store_ingests_overlapping_out_of_order_batches(spark, store, tmp_path):
    uploads_df = store.read(FILE_UPLOADS)
    file_store = files.FileStore(spark, str(tmp_path))
    for batch_filter in (
        "upload_id >= 100",
        "upload_id < 60",
        "upload_id BETWEEN 40 AND 120",
    ):
        file_store.ingest(uploads_df.filter(batch_filter))
    assert_matches_definition(file_store.listing(), store.folder, "ingest_files")

    content_by_id = dict(rows_of(uploads_df.select("upload_id", "content")))
    expected = [
        (name, content_by_id[upload_id])
        for name, upload_id, *_ in run_sql_definition(store.folder, "ingest_files")
    ]
    assert_same_rows(rows_of(file_store.contents(uploads_df)), expected)


def test_download_returns_content_as_of_request_time(spark, tmp_path):
    jan_1 = utc("2024-01-01")
    jan_9 = utc("2024-01-09")
    uploads_df = create_df(
        spark,
        FILE_UPLOADS,
        [(5, jan_1, "a", b"old"), (1, jan_9, "a", b"lost"), (2, jan_9, "a", b"")],
    )
    requests = [
        (1, utc("2023-12-31"), "a"),
        (2, utc("2024-01-08"), "a"),
        (3, jan_9, "a"),
        (4, jan_9, "A"),
    ]
    downloads_df = create_df(
        spark, "request_id bigint, received_at timestamp, file_name string", requests
    )
    result_df = files.fetch_files(downloads_df, uploads_df, f"{tmp_path}/served")
    assert dict(rows_of(result_df.select("request_id", "content"))) == {
        1: None,
        2: b"old",
        3: b"",
        4: None,
    }


def test_read_upload_folder_preserves_file_names(spark, tmp_path):
    names = [
        "plain.txt",
        "a b+c%20[1].img",
        "caf\u00e9",
        "cafe\u0301",
        ".env",
        "_draft",
        "a:b.gz",
        ".plain.txt.crc",
    ]
    for name in names:
        Path(tmp_path, name).write_bytes(name.encode())
        os.utime(tmp_path / name, (0, utc("2024-01-01").timestamp()))
    uploads_df = files.read_upload_folder(spark, str(tmp_path))
    assert dict(uploads_df.dtypes) == FILE_UPLOADS.columns
    assert_same_rows(
        rows_of(uploads_df.drop("upload_id")),
        [(utc("2024-01-01"), name, name.encode()) for name in names],
    )


def test_ingest_folder_upserts_by_file_name(spark, tmp_path):
    folders = {
        "first": {".env": b"old", "_draft": b"kept"},
        "second": {".env": b"new", "empty": b""},
    }
    file_store = files.FileStore(spark, f"{tmp_path}/store")
    for mtime_offset, (folder, contents) in enumerate(folders.items()):
        (tmp_path / folder).mkdir()
        for name, content in contents.items():
            (tmp_path / folder / name).write_bytes(content)
            os.utime(tmp_path / folder / name, (0, 1000 - mtime_offset))
        file_store.ingest_folder(f"{tmp_path}/{folder}")
    listing = rows_of(file_store.listing())
    expected = folders["first"] | folders["second"]
    assert dict(rows_of(file_store.contents(file_store.listing()))) == expected
    assert {row[0]: row[4] for row in listing} == {
        name: sha256(data).hexdigest() for name, data in expected.items()
    }

    file_store.ingest_folder(f"{tmp_path}/second")
    with pytest.raises(FileNotFoundError):
        file_store.ingest_folder(f"{tmp_path}/missing")
    assert_same_rows(rows_of(file_store.listing()), listing)
