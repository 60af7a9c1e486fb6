"""Spark sources for the app's operational stores. Connection details and credentials are always parameters."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, map_from_arrays

from kinlake.functions.times import (
    parse_date_prefix,
    date_prefix_in_range,
    utc_date,
    in_date_range,
)
from kinlake.graph.edges import get_node_ids
from kinlake.operators.rows import conform_to_schema
from kinlake.schemas import GRAPH_NODES, READ_MARKS, RELATIONSHIPS, Table
from kinlake.sources.lake import RUN_DATE_COLUMN

DayRange = tuple[date, date]

# Checksum of a read mark's three ids, in portable SQL that Spark and relational databases evaluate identically.
READ_MARK_CHECKSUM_SQL = (
    "MOD(MOD((MOD(CAST({id} AS BIGINT), 999999937) + 1000000007)"
    " * (MOD(CAST({user_id} AS BIGINT), 999999929) + 1000000009), 2147483647)"
    " * (MOD(CAST(COALESCE({notification_id}, -999999892) AS BIGINT), 999999893) + 1000000021), 2147483647)"
)
READ_MARK_DIGESTS = Table(
    "mark_digests",
    {
        "status": "string",
        "marks": "bigint",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "checksum": "bigint",
    },
)


def mark_digests(marks: DataFrame) -> DataFrame:
    """Aggregate read marks that have a user id and timestamp by UTC date and status, for change detection."""
    checksum = expr(
        READ_MARK_CHECKSUM_SQL.format(**{name: name for name in READ_MARKS.columns})
    )
    grouped = marks.dropna(subset=["user_id", "updated_at"]).groupBy(
        utc_date("updated_at").alias("day"), "status"
    )
    digests_df = grouped.agg(
        count("*"), F.min("updated_at"), F.max("updated_at"), F.sum(checksum)
    )
    return digests_df.drop("day").toDF(*READ_MARK_DIGESTS.columns)


class Store(ABC):
    """A database or directory that holds source tables."""

    @abstractmethod
    def scan(self, table: Table, date_range: DayRange | None = None) -> DataFrame:
        """Read a raw source table. ``date_range`` is a hint for balancing read partitions, not a filter."""

    def read(self, table: Table) -> DataFrame:
        """Read a full table, conformed to its declared schema."""
        return conform_to_schema(self.scan(table), table)

    def read_all(self, tables: Iterable[Table]) -> dict[Table, DataFrame]:
        """Read multiple tables in full and return the DataFrames keyed by table."""
        return {table: self.read(table) for table in tables}

    def read_days(self, table: Table, first: date, last: date) -> DataFrame:
        """Read rows dated ``first`` through ``last``, with each row's date in the ``ds`` column.

        Timestamps use their UTC date, and string timestamps use their date prefix. In both cases the
        predicate is on the raw column, so it can be pushed down to the store.
        """
        df = self.scan(table, (first, last))
        time_col = col(table.time_column)
        if dict(df.dtypes)[table.time_column] == "string":
            date_col = parse_date_prefix(time_col)
            predicate = date_prefix_in_range(time_col, first, last)
        else:
            date_col = utc_date(time_col)
            predicate = in_date_range(time_col, first, last)
        filtered_df = df.filter(predicate).withColumn(RUN_DATE_COLUMN, date_col)
        return conform_to_schema(
            filtered_df, table.with_types({RUN_DATE_COLUMN: "date"})
        )

    def read_mark_digests(self) -> DataFrame:
        """Compute :func:`mark_digests` for the store's read marks."""
        return mark_digests(self.read(READ_MARKS))


@dataclass(frozen=True)
class ParquetStore(Store):
    """A directory with one ``<table>.parquet`` file or subdirectory per table, such as a database export."""

    spark: SparkSession
    folder: str

    def scan(self, table: Table, date_range: DayRange | None = None) -> DataFrame:
        if table.name == GRAPH_NODES.name:
            return get_node_ids(self.scan(RELATIONSHIPS))
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.folder}/{table.name}.parquet"
        )

    def read(self, table: Table) -> DataFrame:
        return self.scan(table)

    def stream(self, table: Table, max_batch_bytes: int = 16 * 2**30) -> DataFrame:
        """Read a table as a file stream, in micro-batches of bounded size."""
        reader = self.spark.readStream.schema(table.ddl).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        # Use a glob so that a single file can also match; a plain path would have to be a directory.
        return reader.parquet(f"{self.folder}/{{{table.name}.parquet}}")


@dataclass(frozen=True)
class JdbcStore(Store):
    """A relational database, read over ``connections`` parallel JDBC connections partitioned by id range.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. ``table_names`` maps table
    names to their SQL identifiers in the database, where the two differ.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16
    fetch_rows: int = 10_000

    def scan(self, table: Table, date_range: DayRange | None = None) -> DataFrame:
        table_name = self.table_names.get(table.name, table.name)
        min_id, max_id = self._load(
            query=self._id_range_query(table_name, table, date_range)
        ).first()
        if min_id is None:
            return self._load(dbtable=table_name)
        return self._load(
            dbtable=table_name,
            partitionColumn=table.id_column,
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=self.connections,
        )

    def read_mark_digests(self) -> DataFrame:
        """Compute digests in the database to avoid transferring rows. It must use UTC, or all dates appear changed."""
        checksum = READ_MARK_CHECKSUM_SQL.format(
            **{name: f'"{name}"' for name in READ_MARKS.columns}
        )
        query = f"""
            SELECT mark_status, COUNT(*) AS marks, MIN(marked_at) AS first_at, MAX(marked_at) AS last_at,
                CAST(SUM(mark_sum) AS BIGINT) AS checksum
            FROM (
                SELECT CAST("updated_at" AS DATE) AS mark_day, CAST("status" AS VARCHAR(4000)) AS mark_status,
                    "updated_at" AS marked_at, {checksum} AS mark_sum
                FROM {self.table_names.get(READ_MARKS.name, READ_MARKS.name)}
                WHERE "user_id" IS NOT NULL AND "updated_at" IS NOT NULL
            ) AS dated_marks
            GROUP BY mark_day, mark_status
        """
        return conform_to_schema(
            self._load(query=query).toDF(*READ_MARK_DIGESTS.columns), READ_MARK_DIGESTS
        )

    def _load(self, **options: object) -> DataFrame:
        jdbc_options = {
            "url": self.url,
            "fetchsize": self.fetch_rows,
            **self.options,
            **options,
        }
        return self.spark.read.format("jdbc").options(**jdbc_options).load()

    @staticmethod
    def _id_range_query(
        table_name: str, table: Table, date_range: DayRange | None
    ) -> str:
        """Build the id bounds query. Ids cluster by date, so full-table bounds would skew a day's rows to one task."""
        id_column = f'"{table.id_column}"'
        time_column = f'"{table.time_column}"'
        query = f"SELECT MIN({id_column}) AS low_id, MAX({id_column}) AS high_id FROM {table_name}"
        if date_range is None:
            return query
        start = date_range[0]
        end = date_range[1] + timedelta(days=1)
        return f"{query} WHERE {time_column} >= '{start} 00:00:00' AND {time_column} < '{end} 00:00:00'"


@dataclass(frozen=True)
class CassandraStore(Store):
    """A Cassandra keyspace, read by token range through the Spark Cassandra connector."""

    spark: SparkSession
    keyspace: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "org.apache.spark.sql.cassandra"

    def scan(self, table: Table, date_range: DayRange | None = None) -> DataFrame:
        reader = self.spark.read.format(self.connector).options(**self.options)
        return reader.load(keyspace=self.keyspace, table=table.name)


@dataclass(frozen=True)
class Neo4jStore(Store):
    """Reads graph nodes, one column per property, through the Neo4j connector for Spark."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    label: str = "User"
    connections: int = 16
    connector: str = "org.neo4j.spark.DataSource"

    def scan(self, table: Table, date_range: DayRange | None = None) -> DataFrame:
        if table.name != GRAPH_NODES.name:
            raise ValueError(f"A graph store exports its nodes only, not {table.name}.")
        reader = self.spark.read.format(self.connector).options(**self.options)
        return reader.load(url=self.url, labels=self.label, partitions=self.connections)

    def all_nodes(self) -> DataFrame:
        """Read nodes of every label, with ``properties`` as a string map. List values are joined with commas."""
        query = (
            "MATCH (n) RETURN keys(n) AS names, [name IN keys(n) | "
            "substring(reduce(text = '', part IN [] + n[name] | text + ',' + toString(part)), 1)] AS texts"
        )
        reader = self.spark.read.format(self.connector).options(**self.options)
        nodes = reader.load(url=self.url, query=query, partitions=self.connections)
        return nodes.select(map_from_arrays("names", "texts").alias("properties"))


@dataclass(frozen=True)
class Sources:
    """The three stores that a run extracts from."""

    relational: Store
    events: Store
    graph: Store

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Use a single directory of Parquet exports for all three stores."""
        store = ParquetStore(spark, folder)
        return cls(store, store, store)
