"""Data lake tables partitioned by run date: CSV for bronze, Parquet for silver, gold and backup."""

import logging
from collections.abc import Sequence
from datetime import date
from enum import StrEnum
from typing import Self

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, inline, struct

from kinlake.operators.rows import conform_to_schema, create_empty_df
from kinlake.runtime import scratch_folder
from kinlake.schemas import Table
from kinlake.sources.folders import Folders, parquet_writer

log = logging.getLogger(__name__)

RUN_DATE_COLUMN = "ds"
UNDATED_PARTITION = "lake_copy=latest"

# RFC 4180 quoting without trimming, to preserve quotes, backslashes, padding and line breaks.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # Multiline CSV files are not splittable, so file size determines downstream read parallelism.
    "maxRecordsPerFile": "250000",
}
CSV_READ_OPTIONS = {
    **CSV_DIALECT,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


class Layer(StrEnum):
    """The layers of the lake, which are also its top-level directories."""

    BRONZE = "bronze"
    SILVER = "silver"
    GOLD = "gold"
    BACKUP = "backup"


class NotWrittenError(FileNotFoundError):
    """Raised when reading a table partition that has no completed write."""


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a bronze CSV writer in overwrite mode."""
    return rows.write.format("csv").mode("overwrite").options(**CSV_WRITE_OPTIONS)


class Lake:
    """Reads and writes partitions at ``<root>/<layer>/<table>/ds=<run date>``.

    Without a run date, a table is stored at ``<root>/<layer>/undated/<table>/lake_copy=latest``. A write replaces
    only its target partition, and only on success; a date with no rows is stored as an empty partition. Reading a
    partition with no completed write raises an error instead of returning an empty result.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folders = Folders(spark, root)
        self.root = self._folders.root

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the cluster's shared scratch directory."""
        return cls(spark, scratch_folder(spark, "lake"))

    def folder(self, layer: Layer, table: Table, run_date: date | None = None) -> str:
        """Return the table's partition path for a run date, or its undated path if no date is given."""
        if run_date is None:
            return f"{self.root}/{layer}/undated/{table.name}/{UNDATED_PARTITION}"
        return f"{self._table_folder(layer, table)}/{RUN_DATE_COLUMN}={run_date}"

    def write(
        self, layer: Layer, table: Table, rows: DataFrame, run_date: date | None = None
    ) -> None:
        """Overwrite one partition of a table."""
        make_writer = csv_writer if layer is Layer.BRONZE else parquet_writer
        columns = [f"`{name.replace('`', '``')}`" for name in table.columns]
        self._folders.replace_partition(
            self.folder(layer, table, run_date), rows.select(*columns), make_writer
        )
        log.info("Wrote %s table %s, %s", layer, table.name, run_date or "undated")

    def write_days(
        self, layer: Layer, table: Table, rows: DataFrame, run_dates: Sequence[date]
    ) -> None:
        """Overwrite multiple partitions in one job. The ``ds`` column must hold each row's run date."""
        make_writer = csv_writer if layer is Layer.BRONZE else parquet_writer
        output_df = rows.select(*table.columns, RUN_DATE_COLUMN)
        self._folders.replace_days(
            self._table_folder(layer, table),
            output_df,
            RUN_DATE_COLUMN,
            run_dates,
            make_writer,
        )
        log.info("Wrote %s table %s, %d days", layer, table.name, len(run_dates))

    def read(
        self, layer: Layer, table: Table, run_date: date | None = None
    ) -> DataFrame:
        """Read one partition of a table with its declared schema.

        In bronze, a header that does not match the schema or a malformed value fails the job, even if a
        downstream filter would drop the row.
        """
        df = self._reader(layer, table).load(
            self._finished_folder(layer, table, run_date)
        )
        return _with_pushdown_barrier(df, table) if layer is Layer.BRONZE else df

    def read_days(
        self, layer: Layer, table: Table, run_dates: Sequence[date]
    ) -> DataFrame:
        """Read multiple partitions of a table, with each row's run date in the ``ds`` column."""
        schema = _get_layer_schema(layer, table).with_types({RUN_DATE_COLUMN: "date"})
        if not run_dates:
            return create_empty_df(self.spark, schema.columns)
        reader = self._reader(layer, schema).option(
            "basePath", self._table_folder(layer, table)
        )
        df = reader.load(
            [self._finished_folder(layer, table, run_date) for run_date in run_dates]
        )
        return (
            _with_pushdown_barrier(df, schema)
            if layer is Layer.BRONZE
            else conform_to_schema(df, schema)
        )

    def read_untyped(self, table: Table, run_date: date | None = None) -> DataFrame:
        """Read a bronze table as strings, taking the column names from the CSV header."""
        folder = self._finished_folder(Layer.BRONZE, table, run_date)
        return self.spark.read.options(**CSV_READ_OPTIONS).csv(folder)

    def stored_days(self, layer: Layer, table: Table) -> list[date]:
        """Return the sorted run dates for which the table has a completed write."""
        prefix = f"{RUN_DATE_COLUMN}="
        names = self._folders.names(self._table_folder(layer, table))
        run_dates = sorted(
            date.fromisoformat(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        )
        return [
            run_date
            for run_date in run_dates
            if self._folders.is_complete(self.folder(layer, table, run_date))
        ]

    def _table_folder(self, layer: Layer, table: Table) -> str:
        return f"{self.root}/{layer}/{table.name}"

    def _finished_folder(
        self, layer: Layer, table: Table, run_date: date | None
    ) -> str:
        folder = self.folder(layer, table, run_date)
        if not self._folders.is_complete(folder):
            raise NotWrittenError(
                f"No finished write of {layer} table {table.name} in {folder}"
            )
        return folder

    def _reader(self, layer: Layer, table: Table) -> DataFrameReader:
        if layer is not Layer.BRONZE:
            return self.spark.read.format("parquet").schema(
                _get_layer_schema(layer, table).ddl
            )
        # Read timestamps as strings and parse them strictly later; the CSV reader would accept values like "12:30".
        csv_schema = table.with_types(
            dict.fromkeys(table.columns_of("timestamp"), "string")
        )
        return (
            self.spark.read.format("csv")
            .options(**CSV_READ_OPTIONS)
            .schema(csv_schema.ddl)
        )


def _with_pushdown_barrier(rows: DataFrame, table: Table) -> DataFrame:
    """Cast rows to the schema and pass them through a generator, so filters cannot be pushed below the parsing."""
    return conform_to_schema(rows, table).select(inline(array(struct(*table.columns))))


def _get_layer_schema(layer: Layer, table: Table) -> Table:
    return table.with_types(table.silver_types) if layer is Layer.SILVER else table
