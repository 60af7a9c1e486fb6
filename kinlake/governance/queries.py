"""Predefined governance queries over a folder of source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kinlake import defaults, schemas
from kinlake.governance import column_types, erasure, quality
from kinlake.governance.archive import UserArchive
from kinlake.plans.extract import extract_tables
from kinlake.runtime import scratch_folder
from kinlake.sources.lake import Lake
from kinlake.sources.stores import ParquetStore, Sources


def event_quality_report(
    spark: SparkSession, data_dir: str, cutoff: datetime = defaults.CUTOFF
) -> DataFrame:
    """Report missing values, future timestamps, duplicates and conflicting ids in the four raw event tables."""
    return quality.build_event_quality_report(
        ParquetStore(spark, data_dir).read_all(schemas.EVENT_TABLES), cutoff
    )


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the foreign key values, across all stores, that match no user or group."""
    tables = ParquetStore(spark, data_dir).read_all(
        (*schemas.LAKE_TABLES, schemas.RELATIONSHIPS)
    )
    return quality.find_broken_references(tables)


def cross_store_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each user id to its event store UUID and count the matching event rows."""
    store = ParquetStore(spark, data_dir)
    return quality.build_cross_store_user_keys(
        store.read(schemas.USERS), store.read_all(quality.ROW_COUNT_COLUMNS)
    )


def infer_bronze_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nine tables to the bronze layer, then infer each column's type from its string values alone."""
    lake = Lake.scratch(spark)
    extract_tables(
        Sources.from_folder(spark, data_dir), lake, schemas.LAKE_TABLES, day=None
    )
    return column_types.infer_types(
        {table.name: lake.read_untyped(table) for table in schemas.LAKE_TABLES}
    )


def erase_requested_users(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rewrite the tables without the users who requested erasure, and report what was removed."""
    store = ParquetStore(spark, data_dir)
    user_ids = erasure.get_erasure_user_ids(store.read(schemas.API_REQUESTS))
    tables = store.read_all(erasure.PERSONAL_DATA_TABLES)
    return erasure.erase_users(
        tables, user_ids, folder or scratch_folder(spark, "erased")
    )


def export_user_data(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive each user's data from all stores as JSON records, and return totals per user and table."""
    archive = UserArchive(spark, folder or scratch_folder(spark, "archive"))
    archive.write(ParquetStore(spark, data_dir).read_all(erasure.PERSONAL_DATA_TABLES))
    return archive.totals()
