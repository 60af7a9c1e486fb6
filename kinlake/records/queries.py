"""Entry points that run the API's bulk operations on a folder of source tables.

Queries that write data take a new output ``folder``, which defaults to one in the cluster's shared storage.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from kinlake import defaults
from kinlake.functions.times import start_of_day
from kinlake.operators.ranking import last_per_key
from kinlake.records import files, inserts, lookups, upserts
from kinlake.records.api_store import ApiStore
from kinlake.records.requests import with_path_id, with_path_param
from kinlake.records.validation import (
    MESSAGE,
    NOTIFICATION,
    SIGN_UP,
    RecordType,
    filter_valid_records,
    validate,
    validate_and_store,
)
from kinlake.runtime import scratch_folder
from kinlake.schemas import (
    API_REQUESTS,
    FILE_UPLOADS,
    GROUPS,
    MEMBERSHIPS,
    USERS,
    Table,
)
from kinlake.sources.stores import ParquetStore
from kinlake.sources.versioned import VersionedTable


def validate_user_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate sign-ups, store the valid ones without undeclared fields and quarantine the rest."""
    return _validate(ParquetStore(spark, data_dir), SIGN_UP, folder)


def validate_message_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate posted messages, store the valid ones and quarantine the rest with their errors."""
    return _validate(ParquetStore(spark, data_dir), MESSAGE, folder)


def validate_notification_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate posted notifications, store the valid ones and quarantine the rest with their errors."""
    return _validate(ParquetStore(spark, data_dir), NOTIFICATION, folder)


def insert_users(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Insert valid sign-ups into the user table with generated ids, and return each request's outcome."""
    store = ParquetStore(spark, data_dir)
    folder = folder or scratch_folder(spark, "sign_ups")
    return inserts.insert_users(
        store.read(API_REQUESTS),
        _copy_to_versioned_table(store, USERS, folder),
        f"{folder}/log",
    )


def insert_groups(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Insert posted groups with generated ids, add their memberships, and return the new groups."""
    store = ParquetStore(spark, data_dir)
    folder = folder or scratch_folder(spark, "new_groups")
    groups = _copy_to_versioned_table(store, GROUPS, folder)
    memberships = _copy_to_versioned_table(store, MEMBERSHIPS, folder)
    requests = store.read(API_REQUESTS)
    users = store.read(USERS)
    return inserts.insert_groups(
        requests, groups, memberships, users, f"{folder}/log", version=1
    )


def upsert_messages(
    spark: SparkSession,
    data_dir: str,
    since: date = defaults.PERIOD_START,
    folder: str | None = None,
) -> DataFrame:
    """Upsert messages received on or after ``since`` into a table built from the earlier writes."""
    return _upsert(ParquetStore(spark, data_dir), MESSAGE, since, folder)


def upsert_notifications(
    spark: SparkSession,
    data_dir: str,
    since: date = defaults.PERIOD_START,
    folder: str | None = None,
) -> DataFrame:
    """Upsert notifications received on or after ``since`` into a table built from the earlier writes."""
    return _upsert(ParquetStore(spark, data_dir), NOTIFICATION, since, folder)


def serve_api_log(
    spark: SparkSession,
    data_dir: str,
    since: date = defaults.PERIOD_START,
    folder: str | None = None,
) -> DataFrame:
    """Replay the request log in two batches split at ``since``, applying each batch's writes before its reads."""
    source = ParquetStore(spark, data_dir)
    api_store = ApiStore(spark, folder or scratch_folder(spark, "api"))
    requests = source.read(API_REQUESTS)
    is_new = col("received_at") >= start_of_day(since)
    api_store.load(source)
    return api_store.serve(requests.filter(~is_new), 1).outcomes.union(
        api_store.serve(requests.filter(is_new), 2).outcomes
    )


def list_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public profile of every user."""
    return lookups.lookup_users(ParquetStore(spark, data_dir).read(USERS))


def lookup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user profile for each request that matches an existing user."""
    store = ParquetStore(spark, data_dir)
    lookup_keys = with_path_id(store.read(API_REQUESTS), "GET", "/users/", "id")
    return lookups.lookup_users(store.read(USERS), lookup_keys).select(
        "request_id", *lookups.PROFILE_COLUMNS
    )


def lookup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each message in the requested conversations."""
    requests = ParquetStore(spark, data_dir).read(API_REQUESTS)
    lookup_keys = with_path_param(requests, "GET", "/messages/", "key").select(
        lower("key").alias("conversation_id")
    )
    # conversation_id is part of the message key, so it is safe to filter on it before deduplicating.
    writes = lookups.lookup_records(
        filter_valid_records(validate(requests, MESSAGE)),
        lookup_keys,
        "conversation_id",
    )
    return last_per_key(writes, MESSAGE.key, upserts.WRITE_ORDER).select(
        *MESSAGE.columns
    )


def lookup_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each notification, read or unread, for the requested users."""
    requests = ParquetStore(spark, data_dir).read(API_REQUESTS)
    lookup_keys = with_path_id(requests, "GET", "/notifications/", "user_id")
    notifications = upserts.get_latest_records(requests, NOTIFICATION).select(
        *NOTIFICATION.columns
    )
    return lookups.lookup_records(notifications, lookup_keys, "user_id")


def groups_with_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every group with its members as a nested array."""
    store = ParquetStore(spark, data_dir)
    return lookups.groups_with_members(
        store.read(GROUPS), store.read(MEMBERSHIPS), store.read(USERS)
    )


def lookup_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group requested by id, with its members sorted and paginated."""
    store = ParquetStore(spark, data_dir)
    lookup_keys = with_path_id(store.read(API_REQUESTS), "GET", "/groups/", "id")
    return lookups.lookup_groups(
        store.read(GROUPS), store.read(MEMBERSHIPS), store.read(USERS), lookup_keys
    )


def group_member_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every group's members, sorted and paginated."""
    store = ParquetStore(spark, data_dir)
    return lookups.paginate_group_members(store.read(MEMBERSHIPS), store.read(USERS))


def ingest_files(
    spark: SparkSession,
    data_dir: str,
    since: date = defaults.PERIOD_START,
    folder: str | None = None,
) -> DataFrame:
    """Ingest the uploads before ``since``, merge in the rest, and return the file store's listing."""
    uploads = ParquetStore(spark, data_dir).read(FILE_UPLOADS)
    file_store = files.FileStore(spark, folder or scratch_folder(spark, "files"))
    is_new = col("uploaded_at") >= start_of_day(since)
    file_store.ingest(uploads.filter(~is_new))
    file_store.ingest(uploads.filter(is_new))
    return file_store.listing()


def fetch_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Resolve each download request to the file version that was current at request time."""
    store = ParquetStore(spark, data_dir)
    downloads = with_path_param(
        store.read(API_REQUESTS), "GET", "/storage/download/", "file_name"
    )
    responses = files.fetch_files(
        downloads,
        store.read(FILE_UPLOADS),
        folder or scratch_folder(spark, "downloads"),
    )
    return responses.drop("received_at", "content")


def _validate(
    store: ParquetStore, record_type: RecordType, folder: str | None
) -> DataFrame:
    folder = folder or scratch_folder(store.spark, "validation")
    return validate_and_store(store.read(API_REQUESTS), record_type, folder).drop(
        "received_at"
    )


def _copy_to_versioned_table(
    store: ParquetStore, table: Table, folder: str
) -> VersionedTable:
    versioned_table = VersionedTable(
        store.spark, f"{folder}/{table.name}", table.columns
    )
    versioned_table.append(store.read(table), version=0)
    return versioned_table


def _upsert(
    store: ParquetStore, record_type: RecordType, since: date, folder: str | None
) -> DataFrame:
    requests = store.read(API_REQUESTS)
    folder = folder or scratch_folder(store.spark, "upserts")
    is_new = col("received_at") >= start_of_day(since)
    upserts.upsert(
        requests.filter(~is_new),
        record_type,
        f"{folder}/table",
        f"{folder}/log/history",
    )
    merged = upserts.upsert(
        requests.filter(is_new), record_type, f"{folder}/table", f"{folder}/log/batch"
    )
    return merged.select(*record_type.columns, "request_id")
