"""Helpers for table directories on any file system that Spark supports.

Data from earlier runs is only ever removed by a Spark overwrite.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit

COMPLETE_MARKER = "_SUCCESS"

Writer = Callable[[DataFrame], DataFrameWriter]


class Folders:
    """Manages directories and ``_SUCCESS`` markers under a root path, using the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root: str = self._fs.makeQualified(self._path(root)).toString()
        self._made: set[str] = set()

    def names(self, folder: str) -> set[str]:
        """Return the entry names in a directory, or an empty set if it does not exist."""
        path = self._path(folder)
        if not self._fs.exists(path):
            return set()
        return {status.getPath().getName() for status in self._fs.listStatus(path)}

    def is_complete(self, folder: str) -> bool:
        """Return whether the directory has a ``_SUCCESS`` marker from a completed write."""
        return self._fs.exists(self._path(folder, COMPLETE_MARKER))

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def make(self, folder: str) -> None:
        """Create a directory if it does not exist."""
        if not self._fs.exists(self._path(folder)) and self._fs.mkdirs(
            self._path(folder)
        ):
            self._made.add(folder)

    def discard(self, folder: str) -> None:
        """Delete a directory only if this instance created it."""
        if folder in self._made:
            self._fs.delete(self._path(folder), True)
            self._made.remove(folder)

    def replace_partition(
        self, folder: str, rows: DataFrame, make_writer: Writer
    ) -> None:
        """Overwrite a ``<column>=<value>`` partition with ``rows``, preserving existing files if the job fails."""
        if self.is_complete(folder):
            parent, _, name = folder.rpartition("/")
            (column, value), files_before = name.split("="), self.names(folder)
            writer = make_writer(rows.withColumn(column, lit(value))).partitionBy(
                column
            )
            writer.option("partitionOverwriteMode", "dynamic").save(parent)
            if self.names(folder) != files_before:
                self._mark_complete(folder)
                return
            rows = rows.limit(0)
        make_writer(rows).save(folder)

    def replace_days(
        self,
        folder: str,
        rows: DataFrame,
        date_column: str,
        dates: Sequence[date] | None,
        make_writer: Writer,
    ) -> None:
        """Overwrite the given date partitions (all if ``dates`` is None) with the matching ``rows``.

        A single job writes all partitions, and existing files stay readable until it succeeds. Dynamic partition
        overwrite skips dates with no rows, so partitions whose files are unchanged afterwards are then emptied.
        """
        if dates is None:
            partitions = [
                name
                for name in self.names(folder)
                if name.startswith(f"{date_column}=")
            ]
        else:
            partitions = [f"{date_column}={day}" for day in dates]
            rows = rows.filter(col(date_column).isin(list(dates)))
        files_before = {
            f"{folder}/{name}": self.names(f"{folder}/{name}") for name in partitions
        }

        writer = make_writer(rows.hint("rebalance", date_column)).partitionBy(
            date_column
        )
        writer.option("partitionOverwriteMode", "dynamic").save(folder)

        for partition, files in files_before.items():
            if files - {COMPLETE_MARKER} and files == self.names(partition):
                make_writer(rows.drop(date_column).limit(0)).save(partition)
            else:
                self._mark_complete(partition)
        self._mark_complete(folder)

    def _mark_complete(self, folder: str) -> None:
        self._fs.create(self._path(folder, COMPLETE_MARKER), True).close()


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer in overwrite mode."""
    return rows.write.format("parquet").mode("overwrite")


def write_and_read(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Write the rows as Parquet and read them back. The target directory must not already exist."""
    rows.write.parquet(folder, partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    )
