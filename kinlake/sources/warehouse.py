"""The warehouse: typed catalog tables that analysts query with SQL."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from kinlake.operators.rows import conform_to_schema
from kinlake.runtime import scratch_folder, unique_name
from kinlake.schemas import USER_SNAPSHOT, WAREHOUSE_ACTIVITY, WAREHOUSE_IMPACT, Table
from kinlake.sources.folders import Folders, parquet_writer

log = logging.getLogger(__name__)

WAREHOUSE_TABLES = (WAREHOUSE_ACTIVITY, WAREHOUSE_IMPACT, USER_SNAPSHOT)


class Warehouse:
    """A catalog database of Parquet tables under ``root``, partitioned by event date where applicable.

    The files are the source of truth: :meth:`attach` registers them in a session catalog that lacks them.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "warehouse"):
        self.spark = spark
        self.database = database
        self._folders = Folders(spark, root)
        self.root = self._folders.root
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_sql_string(self.root)}"
        )
        location = Folders(
            spark, spark.catalog.getDatabase(f"`{database}`").locationUri
        ).root
        if unquote(location) != unquote(self.root):
            raise ValueError(
                f"Database {database} already lies in {location}, not in {self.root}."
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse with a unique database name in the cluster's shared scratch directory."""
        return cls(spark, scratch_folder(spark, "warehouse"), unique_name("warehouse"))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its columns in schema order."""
        return self.spark.table(self._name(table)).select(*table.columns)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite an entire table. A date-partitioned table keeps its existing rows if the job fails."""
        conformed_df = conform_to_schema(df, table)
        if table.time_column:
            self._folders.replace_days(
                self._folder(table),
                conformed_df,
                table.time_column,
                None,
                parquet_writer,
            )
        else:
            parquet_writer(conformed_df).save(self._folder(table))
        self._register(table)
        log.info("Loaded warehouse table %s", table.name)

    def replace_days(self, table: Table, df: DataFrame, dates: Sequence[date]) -> None:
        """Overwrite the given event date partitions from ``df``, emptying any that have no matching rows.

        Rows for other dates are ignored, and other partitions are left unchanged.
        """
        conformed_df = conform_to_schema(df, table)
        self._folders.replace_days(
            self._folder(table), conformed_df, table.time_column, dates, parquet_writer
        )
        self._register(table)
        log.info("Loaded warehouse table %s, %d days", table.name, len(dates))

    def create_if_absent(self, table: Table, df: DataFrame) -> bool:
        """Create a table from ``df`` unless it is already stored. Returns whether it was created."""
        if self._folders.is_complete(self._folder(table)):
            self._register(table)
            return False
        self.replace(table, df)
        return True

    def attach(self) -> list[Table]:
        """Register every stored table in this session's catalog and return those tables."""
        stored_tables = [
            table
            for table in WAREHOUSE_TABLES
            if self._folders.is_complete(self._folder(table))
        ]
        for table in stored_tables:
            self._register(table)
        return stored_tables

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement, resolving unqualified table names against the warehouse database."""
        self.attach()
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(f"`{self.database}`")
        try:
            return self.spark.sql(statement)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def _name(self, table: Table) -> str:
        return f"`{self.database}`.`{table.name}`"

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def _register(self, table: Table) -> None:
        name = self._name(table)
        location = _quote_sql_string(self._folder(table))
        partition_clause = (
            f"PARTITIONED BY (`{table.time_column}`)" if table.time_column else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet {partition_clause} LOCATION {location}"
        )
        if table.time_column:
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(name)


def register_temp_views(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> list[str]:
    """Register DataFrames as temporary views and return the sorted view names as listed in the catalog."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    views_df = spark.sql(
        f"SHOW VIEWS LIKE {_quote_sql_string('|'.join(tables))}"
    ).filter("isTemporary")
    return sorted(view.viewName for view in views_df.collect())


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
