"""Tests for the source stores. JDBC tests use an embedded Derby database, which opens no port."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader

from kinlake.plans.extract import export_graph_nodes
from kinlake.schemas import GRAPH_NODES, MEMBERSHIPS, MESSAGES, READ_MARKS, USERS
from kinlake.sources.lake import Layer
from kinlake.sources.stores import (
    CassandraStore,
    JdbcStore,
    Neo4jStore,
    Sources,
    mark_digests,
)
from tests.support import (
    assert_same_rows,
    execute_and_get_plan,
    create_df,
    rows_of,
    utc,
)

DAY = date(2024, 1, 30)


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    url = "jdbc:derby:memory:stores;create=true"
    times = (
        ["2024-01-29 23:59:59.999999"] * 400
        + ["2024-01-30", "2024-01-30 23:59:59.999999"] * 20
        + ["2024-01-31"]
    )
    # The password is a dummy test value.
    users = [
        (n, "A", "B", f"{n}@example.com", utc(time), None, "secret")
        for n, time in enumerate(times)
    ]
    source_table = USERS.with_types(
        {"id": "int", "created_at": "timestamp", "password": "string"}
    )
    create_df(spark, source_table, users).coalesce(1).write.jdbc(url, "accounts")
    create_df(spark, MEMBERSHIPS, [(1, 1), (1, None), (None, 9), (1, 1)]).coalesce(
        1
    ).write.jdbc(url, MEMBERSHIPS.name)
    return JdbcStore(spark, url, table_names={USERS.name: "accounts"}, connections=4)


def test_jdbc_pushes_down_date_filter_and_excludes_password_column(database):
    daily_df = database.read_days(USERS, DAY, DAY)
    plan = execute_and_get_plan(daily_df)
    assert "*GreaterThanOrEqual(created_at" in plan
    assert "password" not in plan
    assert dict(daily_df.dtypes) == {**USERS.columns, "ds": "date"}
    assert set(rows_of(daily_df.select("created_at"))) == {
        ("2024-01-30 00:00:00",),
        ("2024-01-30 23:59:59.999999",),
    }


def test_jdbc_pushes_down_read_mark_aggregation(spark, database):
    ids = [-(2**63), -1, 0, 7, 2**63 - 1, None]
    times = [
        utc("2024-01-03 11:00"),
        utc("2024-01-03 11:00:00.000001"),
        utc("2024-01-09 11:00"),
        None,
    ]
    rows = [
        (mark_id, *fields)
        for mark_id, fields in enumerate(
            product(ids, ids, ["read", "READ", None], times), -5
        )
    ]
    marks_df = create_df(spark, READ_MARKS, rows)
    marks_df.coalesce(1).write.jdbc(database.url, READ_MARKS.name)
    digests_df = database.read_mark_digests()
    assert "Aggregate" not in execute_and_get_plan(digests_df)
    assert_same_rows(rows_of(digests_df), rows_of(mark_digests(marks_df)))


def test_jdbc_daily_read_is_partitioned_across_all_connections(database):
    by_partition = (
        database.read_days(USERS, DAY, DAY)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
    )
    counts = [count for _, count in rows_of(by_partition.count())]
    assert len(counts) == 4
    assert sum(counts) == 40


def test_jdbc_daily_read_is_empty_for_date_without_rows(database):
    assert rows_of(database.read_days(USERS, date(2020, 1, 1), date(2020, 1, 1))) == []


def test_jdbc_full_read_preserves_null_ids_and_duplicates(database):
    assert_same_rows(
        rows_of(database.read(MEMBERSHIPS)), [(1, 1), (1, None), (None, 9), (1, 1)]
    )


@pytest.fixture(scope="module")
def echo_connector(spark):
    """Register a stub connector that returns its options in one row. The real connectors need running databases."""

    class EchoReader(DataSourceReader):
        def __init__(self, options):
            self.text = " ".join(
                f"{name}={value}" for name, value in sorted(options.items())
            )

        def read(self, partition):
            yield 7, None, None, None, None, self.text

    class Echo(DataSource):
        def schema(self):
            return "id int, group_id string, created_at timestamp, message_id string, user_id string, content string"

        def reader(self, schema):
            return EchoReader(self.options)

    spark.dataSource.register(Echo)
    return Echo.name()


def test_cassandra_store_passes_table_options_to_connector(spark, echo_connector):
    store = CassandraStore(
        spark,
        "app",
        {"spark.cassandra.connection.host": "events.example"},
        echo_connector,
    )
    expected_options = "keyspace=app spark.cassandra.connection.host=events.example table=group_messages"
    assert rows_of(store.read(MESSAGES)) == [(None, None, None, None, expected_options)]


def test_neo4j_store_exports_selected_node_properties(spark, lake, echo_connector):
    store = Neo4jStore(
        spark, "neo4j://graph.example", connections=3, connector=echo_connector
    )
    nodes_table = GRAPH_NODES.with_types({"content": "string"})
    export_graph_nodes(Sources(store, store, store), lake, nodes_table)
    assert rows_of(lake.read(Layer.BRONZE, nodes_table)) == [
        (7, "labels=User partitions=3 url=neo4j://graph.example")
    ]
    assert store.read(GRAPH_NODES).dtypes == [("id", "bigint")]
    with pytest.raises(ValueError, match="nodes only"):
        store.read(MESSAGES)
