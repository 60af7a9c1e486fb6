"""Test helpers for building small tables and comparing results."""

import uuid
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from kinlake import runtime
from kinlake.functions.ids import EVENT_STORE_NAMESPACE
from kinlake.schemas import SOURCE_TABLES, Table
from kinlake.sql_definitions import load_definition

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def event_store_uuid(entity_type, entity_id):
    """Return the event store's UUID for an integer ID."""
    return str(uuid.uuid5(EVENT_STORE_NAMESPACE, f"{entity_type}-{entity_id}"))


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples. The schema is a ``Table`` or a DDL string such as ``"id bigint, name string"``."""
    columns = (
        schema.columns
        if isinstance(schema, Table)
        else dict(column_def.split() for column_def in schema.split(","))
    )
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[data_type]) for name, data_type in columns.items()
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(data_dir, tables, part="all"):
    """Write one Parquet file per source table under ``data_dir``. Tables missing from ``tables`` get an empty file."""
    for table in SOURCE_TABLES:
        table_dir = Path(data_dir) / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file, then rename it so a running stream never reads a partial file.
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])), table_dir / ".arriving"
        )
        (table_dir / ".arriving").rename(table_dir / f"{part}.parquet")
    return str(data_dir)


def rows_of(result):
    """Collect a DataFrame's rows as tuples, converting timestamps to UTC and nested values to tuples."""
    return [_normalize_value(row) for row in result.toArrow().to_pylist()]


def evaluate(spark, column_fn, data_type, values):
    """Apply a column function to each value and return the results in input order."""
    indexed_df = create_df(spark, f"position int, value {data_type}", enumerate(values))
    return [
        value
        for _, value in sorted(
            rows_of(indexed_df.select("position", column_fn(indexed_df["value"])))
        )
    ]


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query over the source tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SOURCE_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        result = connection.sql(query)
        return result.columns, [_normalize_value(row) for row in result.fetchall()]


def run_sql_definition(data_dir, name):
    return run_duckdb_query(data_dir, load_definition(name))[1]


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = Counter(actual)
    expected = Counter(expected)
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"


def assert_matches_definition(result, data_dir, name):
    columns, expected = run_duckdb_query(data_dir, load_definition(name))
    assert result.columns == columns
    assert_same_rows(rows_of(result), expected)


def get_data_file_mtimes(data_dir):
    """Map each data file under ``data_dir`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(data_dir.removeprefix("file:")).rglob("part-*")
    }


def execute_and_get_plan(result):
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_intermediate_plans(monkeypatch):
    """Patch ``runtime.write_and_read`` and return a list that collects each intermediate table's executed plan."""
    plans, original = [], runtime.write_and_read

    def wrapper(df, folder):
        plans.append(execute_and_get_plan(df))
        return original(df, folder)

    monkeypatch.setattr(runtime, "write_and_read", wrapper)
    return plans


def count_scanned_rows(result):
    """Execute a DataFrame and count the rows output by its scans. The session must have AQE disabled."""
    result.collect()
    scans = result._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def count_calls(monkeypatch, module, name):
    """Spy on a module's function and return a list that collects one entry per call."""
    calls, original = [], getattr(module, name)

    def wrapper(*args):
        calls.append(name)
        return original(*args)

    monkeypatch.setattr(module, name, wrapper)
    return calls


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value
