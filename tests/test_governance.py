import json
import re
from collections import Counter
from datetime import datetime

import pytest

from kinlake import schemas
from kinlake.governance import column_types, erasure, queries
from kinlake.governance.archive import UserArchive
from kinlake.silver.rules import CURRENCIES, quarantine
from kinlake.sources.lake import Layer
from kinlake.sources.stores import ParquetStore
from tests.support import (
    assert_same_rows,
    execute_and_get_plan,
    create_df,
    rows_of,
    run_duckdb_query,
    event_store_uuid,
)

TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?", re.ASCII
)
VALUE_CATEGORIES = ("missing", "integers", "decimals", "times", "texts")
INFERRED_TYPES = {
    ("integers",): "bigint",
    ("decimals",): "double",
    ("integers", "decimals"): "double",
    ("times",): "timestamp",
}


def classify_value(value):
    if value in (None, ""):
        return "missing"
    if not isinstance(value, str):
        return {int: "integers", float: "decimals", datetime: "times"}[type(value)]
    if re.fullmatch(r"-?[0-9]+", value) and -(2**63) <= int(value) < 2**63:
        return "integers"
    if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity", value):
        return "decimals"
    try:
        return (
            "times"
            if TIMESTAMP_PATTERN.fullmatch(value) and datetime.fromisoformat(value)
            else "texts"
        )
    except ValueError:
        return "texts"


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_inferred_bronze_types_match_typed_source(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for table in schemas.LAKE_TABLES:
        columns, rows = run_duckdb_query(
            data_dir, f"SELECT {', '.join(table.columns)} FROM {table.name}"
        )
        for index, column in enumerate(columns):
            counts = Counter(classify_value(row[index]) for row in rows)
            inferred_type = INFERRED_TYPES.get(
                tuple(kind for kind in VALUE_CATEGORIES[1:] if counts[kind]), "string"
            )
            expected.append(
                (
                    table.name,
                    column,
                    inferred_type,
                    *(counts[kind] for kind in VALUE_CATEGORIES),
                )
            )
    assert_same_rows(rows_of(queries.infer_bronze_types(spark, data_dir)), expected)


def test_infer_types_classifies_each_value_independently(spark):
    values = [
        str(2**63 - 1),
        str(-(2**63)),
        "0" * 30,
        str(2**63),
        "1.0E7",
        "1e-3",
        "NaN",
    ]
    values += ["1.", "+1", " 1", "nan", "1\n"]
    inferred_df = column_types.infer_types(
        {"t": create_df(spark, "c string", [(value,) for value in values])}
    )
    assert rows_of(inferred_df) == [("t", "c", "string", 0, 3, 4, 0, 5)]


def test_user_lookup_prunes_to_one_bucket_of_latest_archive(
    spark, awkward_dir, empty_dir, tmp_path
):
    archive = UserArchive(spark, str(tmp_path), buckets=4)
    source = ParquetStore(spark, awkward_dir)
    with pytest.raises(FileNotFoundError):
        archive.records()
    archive.write(source.read_all(erasure.PERSONAL_DATA_TABLES))
    user_id, first_name = min(
        rows_of(source.read(schemas.USERS).select("id", "first_name"))
    )
    user_records_df = archive.records(user_id)
    assert re.search(
        r"PartitionFilters: \[.*bucket#\d+L = ", execute_and_get_plan(user_records_df)
    )
    assert_same_rows(
        rows_of(user_records_df),
        [row for row in rows_of(archive.records()) if row[0] == user_id],
    )
    (account,) = (
        json.loads(payload)
        for _, table, payload in rows_of(user_records_df)
        if table == schemas.USERS.name
    )
    assert (list(account), account["first_name"]) == (
        list(schemas.USERS.columns),
        first_name,
    )

    archive.write(ParquetStore(spark, empty_dir).read_all(erasure.PERSONAL_DATA_TABLES))
    assert rows_of(archive.records()) == []


def test_bronze_read_with_inferred_types_matches_explicit_schema(
    spark, sample_dir, lake
):
    lake.write(
        Layer.BRONZE,
        schemas.PURCHASES,
        ParquetStore(spark, sample_dir).read(schemas.PURCHASES),
    )
    typed_df = column_types.with_inferred_types(lake.read_untyped(schemas.PURCHASES))
    assert dict(typed_df.dtypes) == schemas.PURCHASES.columns
    assert_same_rows(
        rows_of(typed_df), rows_of(lake.read(Layer.BRONZE, schemas.PURCHASES))
    )


def test_erasure_preserves_other_rows_is_idempotent_and_rejects_overwrite(
    spark, awkward_dir, tmp_path
):
    source = ParquetStore(spark, awkward_dir)
    target = ParquetStore(spark, f"{tmp_path}/once")
    user_ids_df = erasure.get_erasure_user_ids(source.read(schemas.API_REQUESTS))
    erasure.erase_users(
        source.read_all(erasure.PERSONAL_DATA_TABLES), user_ids_df, target.folder
    )

    erased_uuids = {
        event_store_uuid("user", user_id) for (user_id,) in rows_of(user_ids_df)
    }
    events = rows_of(source.read(schemas.SESSION_EVENTS))
    retained_events = [
        row for row in events if (row[0] or "").lower() not in erased_uuids
    ]
    assert 0 < len(retained_events) < len(events)
    assert_same_rows(rows_of(target.read(schemas.SESSION_EVENTS)), retained_events)

    rerun_df = erasure.erase_users(
        target.read_all(erasure.PERSONAL_DATA_TABLES), user_ids_df, f"{tmp_path}/twice"
    )
    assert rows_of(rerun_df.select("rows_removed")) == [(0,)] * 9

    with pytest.raises(Exception, match="already exists"):
        erasure.erase_users(
            target.read_all(erasure.PERSONAL_DATA_TABLES), user_ids_df, target.folder
        )
    assert_same_rows(rows_of(target.read(schemas.SESSION_EVENTS)), retained_events)


def test_quarantine_preserves_valid_rows_and_records_failed_rules(
    spark, awkward_dir, tmp_path
):
    quarantine(
        spark,
        ParquetStore(spark, awkward_dir).read_all([schemas.PURCHASES]),
        str(tmp_path),
    )
    table_dir = f"{tmp_path}/{schemas.PURCHASES.name}"
    valid_df, invalid_df = (
        spark.read.parquet(f"{table_dir}/screening={name}")
        for name in ("accepted", "quarantined")
    )
    valid_sql = f"FROM user_purchases WHERE isfinite(amount) AND amount >= 0 AND currency IN {CURRENCIES}"
    assert_same_rows(
        rows_of(valid_df.select(*schemas.PURCHASES.columns)),
        run_duckdb_query(awkward_dir, valid_sql)[1],
    )
    assert {rules for *_, rules in rows_of(invalid_df)} == {
        ("amount",),
        ("currency",),
        ("amount", "currency"),
    }
