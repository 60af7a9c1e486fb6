"""Versioned Parquet tables. Each version is a new directory, so an interrupted write never affects readers."""

import re
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kinlake.operators.rows import conform_to_schema, create_empty_df
from kinlake.schemas import Table
from kinlake.sources.folders import Folders, parquet_writer

VERSION_FOLDER_PATTERN = re.compile(
    r"(?P<last>\d+)-(?:(?P<single>changes)|since-(?P<first>\d+)|snapshot)"
)

# Compaction also includes an older part if it is at most this many times the combined size of the newer parts.
SIZE_RATIO = 2

# Small Parquet pages let lookups on a sorted table skip most of the data.
SORTED_PAGE_ROWS = 1000

Merge = Callable[[DataFrame], DataFrame]


class _Part(NamedTuple):
    """A directory containing the changes for versions ``first`` through ``last``."""

    first: int
    last: int
    folder: str


class VersionedTable:
    """A table stored as directories that each hold the changes for one version or a range of versions.

    ``merge`` reduces rows from multiple versions to the current state, for example by keeping the latest row per
    key. Each batch of changes must already be reduced on its own. Without ``merge``, the table is append-only.
    With ``sorted_by``, files are sorted by that column, so filters on it can skip most Parquet pages.

    A directory is visible to readers only after its write completes. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Mapping[str, str],
        merge: Merge | None = None,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self._folders = Folders(spark, folder)
        self._table = Table(folder, columns)
        self._merge = merge
        self._sorted_by = sorted_by

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written."""
        return self._merged(self._live_parts())

    def read_unmerged(self, before: int | None) -> DataFrame:
        """Return unmerged rows from versions earlier than ``before``, so callers can filter before merging."""
        return self._load(self._live_parts(before))

    def append(self, changes: DataFrame, version: int | None = None) -> DataFrame:
        """Write a batch of changes and read it back. An explicit ``version`` makes the call idempotent."""
        version = self._latest_version() + 1 if version is None else version
        return self._write(changes, f"{version:010d}-changes")

    def compact(self, max_parts: int = 1) -> None:
        """Compact the newest parts into one if there are more than ``max_parts`` live parts.

        Older parts that are much larger are skipped, which keeps write amplification logarithmic.
        """
        parts = self._live_parts()
        if len(parts) <= max_parts:
            return
        sizes = [self._folders.size(part.folder) for part in parts]
        num_to_compact = len(parts) - max_parts + 1
        while num_to_compact < len(parts) and sizes[num_to_compact] <= SIZE_RATIO * sum(
            sizes[:num_to_compact]
        ):
            num_to_compact += 1
        merged_df = self._merged(parts[:num_to_compact])
        if self._sorted_by:
            merged_df = merged_df.repartitionByRange(self._sorted_by)
        suffix = (
            "snapshot"
            if num_to_compact == len(parts)
            else f"since-{parts[num_to_compact - 1].first:010d}"
        )
        self._write(merged_df, f"{parts[0].last:010d}-{suffix}")

    def superseded(self, keep_versions: int) -> list[str]:
        """List directories not needed by the current or previous ``keep_versions`` versions, regardless of age."""
        oldest_retained = self._latest_version() - keep_versions
        required_parts = self._live_parts(before=oldest_retained + 1)
        return [
            part.folder
            for part in self._parts()
            if part.last <= oldest_retained and part not in required_parts
        ]

    def discard_superseded(self, keep_versions: int) -> None:
        """Delete superseded directories created by this instance. Directories from earlier runs are kept."""
        for folder in self.superseded(keep_versions):
            self._folders.discard(folder)

    def _write(self, df: DataFrame, part_name: str) -> DataFrame:
        folder = f"{self._folders.root}/{part_name}"
        df = conform_to_schema(df, self._table)
        options = {}
        if self._sorted_by:
            df = df.sortWithinPartitions(self._sorted_by)
            options["parquet.page.row.count.limit"] = SORTED_PAGE_ROWS
        self._folders.make(folder)
        parquet_writer(df).options(**options).save(folder)
        return self.spark.read.schema(self._table.ddl).parquet(folder)

    def _merged(self, parts: list[_Part]) -> DataFrame:
        df = self._load(parts)
        return (
            conform_to_schema(self._merge(df), self._table)
            if self._merge and len(parts) > 1
            else df
        )

    def _load(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, self._table.columns)
        return self.spark.read.schema(self._table.ddl).parquet(
            *(part.folder for part in parts)
        )

    def _latest_version(self) -> int:
        return max((part.last for part in self._live_parts()), default=-1)

    def _parts(self) -> list[_Part]:
        """List all parts, newest first, breaking ties by widest version range."""
        matches = filter(
            None,
            map(
                VERSION_FOLDER_PATTERN.fullmatch,
                self._folders.names(self._folders.root),
            ),
        )
        parts = []
        for match in matches:
            first_version = match["last"] if match["single"] else match["first"] or 0
            parts.append(
                _Part(
                    int(first_version),
                    int(match["last"]),
                    f"{self._folders.root}/{match.string}",
                )
            )
        return sorted(parts, key=lambda part: (-part.last, part.first))

    def _live_parts(self, before: int | None = None) -> list[_Part]:
        """List the completed parts that cover each version exactly once, newest first."""
        live_parts = []
        for part in self._parts():
            if (before is None or part.last < before) and self._folders.is_complete(
                part.folder
            ):
                live_parts.append(part)
                before = part.first
        return live_parts
