"""Uploaded files stored as Parquet rows. Versions are resolved from metadata, so content is moved at most once."""

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from kinlake.operators.joins import skew_join
from kinlake.operators.ranking import last_per_key
from kinlake.operators.rows import union_all
from kinlake.operators.timeline import asof_join
from kinlake.runtime import materialize, get_shuffle_partitions
from kinlake.schemas import FILE_UPLOADS
from kinlake.sources.folders import write_and_read
from kinlake.sources.versioned import VersionedTable

VERSION_ORDER = ("uploaded_at", "upload_id")
FINGERPRINT_COLUMNS = {"size_bytes": "bigint", "sha256": "string"}
BYTES_PER_READ_TASK = 64 << 20


class FileStore:
    """File store keyed by exact file name, where the latest upload supersedes earlier ones.

    The store is an append-only log with one row per upload. Content is stored only for uploads that were the
    latest version at ingestion time, so ingestion never rewrites existing data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._log = VersionedTable(
            spark, folder, {**FILE_UPLOADS.columns, **FINGERPRINT_COLUMNS}
        )

    def ingest(self, uploads: DataFrame) -> None:
        """Merge uploads into the store. Batches may arrive out of order, overlap or be replayed."""
        existing, incoming = (
            df.select("file_name", *VERSION_ORDER) for df in (self._log.read(), uploads)
        )
        latest = last_per_key(
            union_all([existing, incoming]), ["file_name"], VERSION_ORDER
        )
        current = latest.select("upload_id", lit(True).alias("is_current"))
        new_uploads = materialize(
            incoming.join(existing, "upload_id", "left_anti").join(
                current, "upload_id", "left"
            )
        )

        current_uploads = uploads.join(
            new_uploads.filter("is_current"), "upload_id", "left_semi"
        ).withColumns(_fingerprint_columns())
        self._log.append(
            union_all([current_uploads, new_uploads.filter(isnull("is_current"))])
        )

    def ingest_folder(self, folder: str) -> DataFrame:
        """Upsert every file in a folder by file name, and return the files as uploads.

        Stored files that are absent from the folder are retained. Previously ingested files are skipped unless
        they have been modified, so ingesting a folder is idempotent.
        """
        uploads = read_upload_folder(self._log.spark, folder)
        latest_micros = (
            self._log.read().agg(F.max(unix_micros("uploaded_at"))).first()[0] or 0
        )
        self.ingest(
            uploads.withColumn(
                "uploaded_at",
                greatest("uploaded_at", timestamp_micros(lit(latest_micros + 1))),
            )
        )
        return uploads

    def listing(self) -> DataFrame:
        """Return each file's latest upload, size, SHA-256 and upload count, without reading its content."""
        metadata = self._log.read().select(
            "file_name", "upload_id", "uploaded_at", *FINGERPRINT_COLUMNS
        )
        return last_per_key(
            metadata, ["file_name"], VERSION_ORDER, count("*").alias("uploads")
        )

    def contents(self, requested_files: DataFrame) -> DataFrame:
        """Return the current ``content`` of each stored file whose ``file_name`` is in ``requested_files``."""
        current = self.listing().join(
            requested_files.select("file_name").distinct(), "file_name", "left_semi"
        )
        files = self._log.read().join(
            materialize(current.select("upload_id")), "upload_id", "left_semi"
        )
        return files.select("file_name", "content")


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a landing folder (non-recursively) as uploads, timestamped by modification time.

    Spark's file sources skip empty files and names that start with a dot or an underscore. The folder is therefore
    listed on the driver, and executors read the files only if ``content`` is selected. A missing folder or an
    unreadable file raises an error.
    """
    filesystem, root = fs.FileSystem.from_uri(
        folder if urlsplit(folder).scheme else Path(folder).absolute()
    )
    files = [
        info
        for info in filesystem.get_file_info(fs.FileSelector(root))
        if info.type != fs.FileType.Directory
    ]
    metadata = {
        "file_name": pa.array([info.base_name for info in files], pa.string()),
        "size": pa.array([info.size for info in files], pa.int64()),
        "modified": pa.array([info.mtime_ns // 1000 for info in files], pa.int64()),
    }

    def read_contents(file_names: pa.Array) -> pa.Array:
        contents = []
        for file_name in file_names.to_pylist():
            with filesystem.open_input_file(f"{root}/{file_name}") as file:
                contents.append(file.read())
        return pa.array(contents, pa.binary())

    num_partitions = max(
        get_shuffle_partitions(spark),
        sum(info.size or 0 for info in files) // BYTES_PER_READ_TASK,
    )
    return (
        spark.createDataFrame(pa.table(metadata))
        .repartition(num_partitions)
        .select(
            xxhash64(lit(root), *metadata).alias("upload_id"),
            timestamp_micros("modified").alias("uploaded_at"),
            "file_name",
            arrow_udf(read_contents, "binary")("file_name").alias("content"),
        )
    )


def fetch_files(downloads: DataFrame, uploads: DataFrame, folder: str) -> DataFrame:
    """Join each download request to the version of its ``file_name`` that was current as of ``received_at``.

    Each served version is written once to the new ``folder``, regardless of how many requests match it. The
    result includes a ``content`` column, which is only read if the caller selects it.
    """
    versions = uploads.groupBy("file_name", "uploaded_at").agg(
        F.max("upload_id").alias("upload_id")
    )
    resolved_downloads = materialize(
        asof_join(downloads, versions, ["file_name"], "received_at", "uploaded_at")
    )
    requested_uploads = uploads.join(
        resolved_downloads.select("upload_id").distinct(), "upload_id", "left_semi"
    )
    served_files = write_and_read(
        requested_uploads.select("upload_id", "content").withColumns(
            _fingerprint_columns()
        ),
        folder,
    )
    return skew_join(resolved_downloads, served_files, "upload_id", "left").select(
        *downloads.columns,
        isnotnull("upload_id").alias("is_found"),
        "upload_id",
        *FINGERPRINT_COLUMNS,
        "content",
    )


def _fingerprint_columns() -> dict[str, Column]:
    return {
        "size_bytes": length("content").cast("bigint"),
        "sha256": sha2("content", 256),
    }
