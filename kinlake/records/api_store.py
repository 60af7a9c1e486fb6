"""The API's five backing tables and batch processing of the requests that read and write them."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, lower, when

from kinlake.functions.ids import UUID_PATTERN
from kinlake.functions.text import is_full_match
from kinlake.operators.joins import skew_join
from kinlake.operators.rows import union_all
from kinlake.records.inserts import insert_groups, insert_users
from kinlake.records.lookups import lookup_records
from kinlake.records.requests import filter_post_requests, with_path_id, with_path_param
from kinlake.records.upserts import merge_writes
from kinlake.records.validation import (
    MESSAGE,
    NEW_GROUP,
    NOTIFICATION,
    RecordType,
    filter_valid_records,
    validate_and_store,
)
from kinlake.runtime import run_concurrently, unique_name
from kinlake.schemas import GROUPS, MEMBERSHIPS, USERS
from kinlake.sources.folders import write_and_read
from kinlake.sources.stores import Store
from kinlake.sources.versioned import VersionedTable

# Lookup key for each collection.
READ_KEYS = {
    "users": "id",
    "groups": "id",
    "notifications": "user_id",
    "messages": "conversation_id",
}
MAX_PARTS = 8


@dataclass(frozen=True)
class ServedBatch:
    """Batch results: one row per request in ``outcomes``, and the lookup results per collection in ``found``.

    ``outcome`` is ``stored``, ``invalid`` or ``duplicate`` for writes, ``answered`` for reads by key, and ``other``
    for all remaining requests. Reads also report the number of matching ``records`` and their ``last_write``.
    """

    outcomes: DataFrame
    found: Mapping[str, DataFrame]


class ApiStore:
    """Store for users, groups, memberships, messages and notifications. Records keep their source ``request_id``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.users = VersionedTable(
            spark, f"{folder}/users", {**USERS.columns, "request_id": "bigint"}
        )
        self.groups = VersionedTable(
            spark, f"{folder}/groups", {**GROUPS.columns, "request_id": "bigint"}
        )
        self.memberships = VersionedTable(
            spark, f"{folder}/memberships", MEMBERSHIPS.columns
        )

    def load(self, source: Store) -> None:
        """Load the initial users, groups and memberships from ``source`` as batch 0."""
        load_jobs = [
            partial(
                target.append,
                source.read(table).withColumn("request_id", lit(None)),
                version=0,
            )
            for table, target in (
                (USERS, self.users),
                (GROUPS, self.groups),
                (MEMBERSHIPS, self.memberships),
            )
        ]
        run_concurrently(self._spark, load_jobs)

    def serve(self, requests: DataFrame, batch: int) -> ServedBatch:
        """Apply a batch's writes, then serve its reads from the updated tables.

        Batches are numbered from 1. Replaying the latest batch, e.g. after a failure, stores the same rows and
        returns the same results. Rejected requests are quarantined under ``log``, without their bodies.
        """
        log_folder = f"{self._folder}/log/{unique_name(f'batch_{batch}')}"
        upsert_jobs = [
            partial(self._upsert, requests, record_type, log_folder)
            for record_type in (MESSAGE, NOTIFICATION)
        ]
        write_results = run_concurrently(
            self._spark,
            [*upsert_jobs, partial(self._insert, requests, batch, log_folder)],
        )
        outcomes = [outcome for outcome, _ in write_results]
        lookup_results = {}
        for collection, records in (
            table for _, tables in write_results for table in tables.items()
        ):
            read_requests = _parse_read_requests(requests, collection)
            lookup_results[collection] = lookup_records(
                records, read_requests, READ_KEYS[collection]
            )
            outcomes.append(
                _build_read_outcomes(
                    read_requests, lookup_results[collection], READ_KEYS[collection]
                )
            )

        all_requests = requests.select("request_id", lit(batch).alias("batch"))
        all_outcomes = all_requests.join(
            union_all(outcomes), "request_id", "left"
        ).fillna("other", ["outcome"])
        return ServedBatch(
            write_and_read(all_outcomes, f"{log_folder}/outcomes"), lookup_results
        )

    def _insert(
        self, requests: DataFrame, batch: int, log_folder: str
    ) -> tuple[DataFrame, dict[str, DataFrame]]:
        sign_up_outcomes = insert_users(
            requests, self.users, f"{log_folder}/users", batch
        )
        new_groups = insert_groups(
            requests,
            self.groups,
            self.memberships,
            self.users.read(),
            f"{log_folder}/groups",
            batch,
        )
        group_requests = filter_post_requests(requests, NEW_GROUP.path).join(
            new_groups, "request_id", "left"
        )
        outcomes = [
            sign_up_outcomes.select("request_id", "outcome").replace(
                "inserted", "stored"
            ),
            group_requests.select("request_id", _write_outcome(isnotnull("id"))),
        ]
        return union_all(outcomes), {
            "users": self.users.read(),
            "groups": self.groups.read(),
        }

    def _upsert(
        self, requests: DataFrame, record_type: RecordType, log_folder: str
    ) -> tuple[DataFrame, dict[str, DataFrame]]:
        collection = record_type.path.removeprefix("/")
        validated = validate_and_store(
            requests, record_type, f"{log_folder}/{collection}"
        )
        records = merge_writes(
            filter_valid_records(validated),
            record_type,
            f"{self._folder}/{collection}",
            MAX_PARTS,
        )
        return validated.select("request_id", _write_outcome(col("is_valid"))), {
            collection: records
        }


def _write_outcome(is_valid: Column) -> Column:
    return when(is_valid, "stored").otherwise("invalid").alias("outcome")


def _parse_read_requests(requests: DataFrame, collection: str) -> DataFrame:
    key = READ_KEYS[collection]
    if collection != "messages":
        return with_path_id(requests, "GET", f"/{collection}/", key)
    read_requests = with_path_param(requests, "GET", "/messages/", key)
    return read_requests.filter(is_full_match(col(key), UUID_PATTERN)).withColumn(
        key, lower(key)
    )


def _build_read_outcomes(
    read_requests: DataFrame, matched_records: DataFrame, key: str
) -> DataFrame:
    key_stats = matched_records.groupBy(key).agg(
        count("*").alias("records"), F.max("request_id").alias("last_write")
    )
    responses = skew_join(read_requests, key_stats, key, "left").fillna(0, ["records"])
    return responses.select(
        "request_id", lit("answered").alias("outcome"), "records", "last_write"
    )
